from datetime import date

import pytest

from tallyhouse.payroll.periods import get_employee_months, get_period_months
from tests.support import to_multiset, make_raw_df

MONTH = date(2023, 2, 1)


@pytest.mark.parametrize("months", [None, [MONTH]])
def test_neither_payslips_nor_periods_are_broadcast(spark, months):
    period = {"codigoempresa": 1, "codigopercalculo": 2, "data_execucao": MONTH}
    periods_df = make_raw_df(
        spark, "periodocalculo", [period | {"datainicialfolha": MONTH}]
    )
    payslips_df = make_raw_df(
        spark, "funcpercalculo", [period | {"codigofunccontr": 3}]
    )
    joined_df = get_employee_months(payslips_df, get_period_months(periods_df, months))
    assert to_multiset(joined_df) == to_multiset([(1, 3, MONTH)])
    assert (
        "BroadcastExchange"
        not in joined_df._jdf.queryExecution().executedPlan().toString()
    )
