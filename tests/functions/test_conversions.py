from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import DoubleType, IntegerType

from tallyhouse.functions import conversions, money
from tests.support import evaluate_expression, make_df


def assert_conversion(spark, conversion, valid_cases, invalid_inputs):
    expected = valid_cases | dict.fromkeys([None, *invalid_inputs])
    assert evaluate_expression(spark, conversion(F.col("text")), expected) == expected


def test_to_integer_requires_ascii_digits_within_range(spark):
    valid_cases = {"7": 7, " +007 ": 7, "-2147483648": -(2**31), "0" * 40 + "5": 5}
    invalid_inputs = [
        "",
        " ",
        "1.0",
        "1e3",
        "7\n",
        "\t7",
        "1 2",
        "٣",
        "2147483648",
        "--1",
    ]
    assert_conversion(spark, conversions.to_integer, valid_cases, invalid_inputs)


def test_all_integers_requires_every_element_to_be_valid(spark):
    arrays = [
        [],
        [" 1", "-2"],
        ["1", ""],
        ["1,2"],
        ["1", "\t2"],
        ["1", "2147483648"],
        ["1", None],
    ]
    df = make_df(spark, "texts array<string>", zip(arrays))
    results = df.select(conversions.all_integers(F.col("texts"))).collect()
    assert [is_valid for (is_valid,) in results] == [True] * 2 + [False] * 5


def test_to_decimal_rounds_half_away_from_zero_and_rejects_overflow(spark):
    valid_cases = {
        "7.125": "7.13",
        "-1.005": "-1.01",
        " 5. ": "5",
        ".5": "0.5",
        "999.994": "999.99",
    }
    assert_conversion(
        spark,
        lambda col: conversions.to_decimal(col, "decimal(5,2)"),
        {text: Decimal(value) for text, value in valid_cases.items()},
        ["", ".", "12,50", "1e2", "NaN", "999.995", "1100.00", "9" * 5000],
    )


def test_to_date_requires_valid_iso_date(spark):
    invalid_inputs = [
        "2023-02-29",
        "0000-00-00",
        "0000-01-01",
        "2023-2-1",
        " 2023-02-01",
        "2023",
        "",
    ]
    assert_conversion(
        spark, conversions.to_date, {"2024-02-29": date(2024, 2, 29)}, invalid_inputs
    )


def test_time_is_truncated_without_shifting_date(spark):
    texts = [
        "2021-05-06",
        "2021-05-06 23:59:59",
        "2021-05-06T00:00",
        "2021-05-06T23:00:00.5-03:00",
    ]
    invalid_inputs = [
        "2021-02-30 10:00:00",
        "2021-05-06 25:00:00",
        "2021-05-06 soon",
        "",
    ]
    assert_conversion(
        spark,
        conversions.to_date_without_time,
        dict.fromkeys(texts, date(2021, 5, 6)),
        invalid_inputs,
    )


def test_to_timestamp_ignores_daylight_saving(spark):
    sao_paulo_dst_gap = {"2018-11-04 00:30:00": datetime(2018, 11, 4, 0, 30)}
    invalid_inputs = ["2018-11-04", "2018-11-04T00:30:00", "2018-11-04 24:00:00"]
    assert_conversion(
        spark, conversions.to_timestamp, sao_paulo_dst_gap, invalid_inputs
    )


def test_to_bytes_accepts_hex_or_plain_text(spark):
    valid_cases = {
        "\\x00fF": b"\x00\xff",
        "\\x": b"",
        "": b"",
        "é": "é".encode(),
        "\\X00": b"\\X00",
    }
    assert_conversion(
        spark, conversions.to_bytes, valid_cases, ["\\xabc", "\\xzz", "\\x0\n"]
    )


def test_double_to_integer_rounds_half_to_even(spark):
    values = [
        2.5,
        3.5,
        -2.5,
        2147483647.4,
        2147483647.5,
        float("nan"),
        float("inf"),
        None,
    ]
    converted = conversions.convert(F.col("x"), DoubleType(), IntegerType())
    rows = make_df(spark, "x double", zip(values)).select(converted).collect()
    assert [row[0] for row in rows] == [2, 4, -2, 2147483647, None, None, None, None]


def test_to_flag_maps_null_to_zero(spark):
    flag = conversions.to_flag(F.col("text") == "yes")
    assert evaluate_expression(spark, flag, ["yes", "no", None]) == {
        "yes": 1,
        "no": 0,
        None: 0,
    }


def test_amount_arithmetic_preserves_ten_decimal_places(spark):
    epsilon, one = (lit(text).cast(money.AMOUNT) for text in ("0.0000000001", "1"))
    result = (
        spark.range(1)
        .select(money.add_amounts(one, epsilon), money.subtract_amounts(one, epsilon))
        .first()
    )
    assert tuple(result) == (Decimal("1.0000000001"), Decimal("0.9999999999"))
