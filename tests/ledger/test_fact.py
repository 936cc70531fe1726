from datetime import date

from tallyhouse.functions.dates import DateSpan
from tallyhouse.ledger.accounts import build_expense_account
from tests.support import to_multiset, make_raw_df

WINDOW = DateSpan(date(2023, 1, 19), date(2023, 3, 19))
VALID_LINE = {"data": "2023-02-01", "idplanocontas": "7", "conta": "2.1", "valor": "1"}


def staged(spark, overrides):
    return make_raw_df(
        spark,
        "st_relatorio_receita_despesa",
        [VALID_LINE | override for override in overrides],
    )


def test_expense_dimension_keeps_top_two_levels(spark):
    expected = {
        "2": None,
        "2.": None,
        "2.1": 1,
        "2.01": 1,
        "2.1.": 1,
        "2.1..5": 1,
        " 02 .3": 3,
    }
    paths = [
        *expected,
        *expected,
        "2.1.3",
        "2..1",
        "1.1",
        "12.1",
        "2.x",
        "2.x",
        "",
        None,
    ]
    result = build_expense_account(staged(spark, [{"conta": path} for path in paths]))
    assert to_multiset(result.rows) == to_multiset(
        (path, None, 2, level) for path, level in expected.items()
    )
    assert to_multiset(result.unconverted) == to_multiset([("conta", "2.x", 2)])
