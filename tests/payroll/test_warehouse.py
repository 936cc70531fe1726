from datetime import date
from decimal import Decimal

from tallyhouse.payroll import dimensions
from tallyhouse.plans.payroll_warehouse import run_payroll_warehouse
from tests.support import to_multiset, make_raw_df

JANUARY = date(2023, 1, 18)
FEBRUARY = date(2023, 2, 18)


def payslips(spark, versions):
    """Build one period's payslips, without a load date, from (employee, calculation) pairs."""
    fields = ("codigoempresa", "codigopercalculo", "codigofunccontr", "seqcalculo")
    rows = [dict(zip(fields, (1, 1, *version))) for version in versions]
    return make_raw_df(spark, "funcpercalculo", rows).drop("data_execucao")


def test_payslip_keeps_first_version_and_load_date(spark, warehouse):
    january_df = payslips(spark, [(1, 1), (2, 1), (None, 1)])
    february_df = payslips(spark, [(1, 2), (3, 1), (3, 2), (None, 1)])
    run_payroll_warehouse(warehouse, {"funcpercalculo": january_df}, JANUARY)
    counts = run_payroll_warehouse(warehouse, {"funcpercalculo": february_df}, FEBRUARY)

    assert to_multiset(counts) == to_multiset([("dim_payslip", 4, 0, 3, 6)])
    stored_df = dimensions.PAYSLIP.table(warehouse).read()
    assert to_multiset(
        stored_df.select("codigofunccontr", "seqcalculo", "data_execucao")
    ) == to_multiset(
        [(1, 1, JANUARY), (2, 1, JANUARY), (None, 1, JANUARY)]
        + [(3, 1, FEBRUARY), (3, 2, FEBRUARY), (None, 1, FEBRUARY)]
    )


def test_users_can_be_loaded_without_secrets(spark, warehouse):
    # The password is a dummy test value.
    values = ["7", "ana", None, "made-up-password", None, None, "12.345", *[None] * 15]
    users_df = make_raw_df(
        spark, "folha_cadastros", [("usuario", values), ("usuario", values[:21])]
    )
    counts = run_payroll_warehouse(
        warehouse, {"usuario": users_df}, JANUARY, keep_user_secrets=False
    )

    assert to_multiset(counts) == to_multiset([("dim_user", 2, 1, 1, 1)])
    (user,) = dimensions.USER.table(warehouse).read().collect()
    assert (user.codigousuario, user.custohora, len(user)) == (7, Decimal("12.35"), 20)
    assert "made-up-password" not in tuple(user) and "edocauth" not in user.asDict()
    for table in (warehouse.staging("usuario"), warehouse.rejects("dim_user_rows")):
        assert "made-up-password" not in str(table.read().collect())


def test_table_without_dimension_is_only_staged(spark, warehouse):
    sources = {"other": spark.range(2), "funcpercalculo": payslips(spark, [])}
    counts = run_payroll_warehouse(warehouse, sources, JANUARY)
    assert to_multiset(counts) == to_multiset([("dim_payslip", 0, 0, 0, 0)])
    assert to_multiset(warehouse.staging("other").read()) == to_multiset(
        [(0, JANUARY), (1, JANUARY)]
    )
