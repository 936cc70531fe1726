from pyspark.sql.functions import array, col

from tallyhouse.functions import text
from tests.support import evaluate_expression


def test_coded_label_splits_on_first_dot(spark):
    expected = {
        "3. Trib. Federal": ["3", "Trib. Federal"],
        "7": ["7", "7"],
        "4.\tA ": ["4", "\tA"],
    }
    parts = array(text.label_code(col("text")), text.label_text(col("text")))
    assert evaluate_expression(spark, parts, expected) == expected


def test_tax_ids_are_normalised_to_significant_digits(spark):
    expected = {
        "00.111.222/0001-30": "111222000130",
        "ISENTO": None,
        "000": None,
        " 1 0": "10",
    }
    assert (
        evaluate_expression(spark, text.significant_digits(col("text")), expected)
        == expected
    )


def test_dotted_parent_drops_last_segment(spark):
    expected = {"2.10.3": "2.10", "2.1": "2", "2": None, None: None}
    assert (
        evaluate_expression(spark, text.dotted_parent(col("text")), expected)
        == expected
    )


def test_dotted_pieces_keeps_empty_segments_and_limits_depth(spark):
    expected = {"2..1.x": ["2", "", "1"], "2.": ["2", ""], "": [""]}
    assert (
        evaluate_expression(spark, text.dotted_pieces(col("text"), 3), expected)
        == expected
    )
