from tallyhouse.definitions import get_definition
from tallyhouse.payroll import periods, queries
from tests.support import to_multiset, make_raw_df, connect_raw_database


def test_amendments_are_classified_as_resolved_dangling_or_cyclic(spark):
    fields = (
        "codigoempresa",
        "codigopercalculo",
        "codigoempresacompl",
        "codigopercalccompl",
    )
    links = [
        (1, 1, None, 5),
        (1, 2, 1, 1),
        (1, 2, 1, 9),
        (2, 1, 1, 2),
        (1, 3, 1, 9),
        (1, 4, 1, 4),
        (1, 5, 1, 4),
        (None, 6, 1, 1),
    ]
    extract_df = make_raw_df(
        spark, "periodocalculo", [dict(zip(fields, link)) for link in links]
    )
    assert to_multiset(periods.resolve_amendment_origins(extract_df)) == to_multiset(
        [
            (1, 2, "resolved", 1, 1, 1),
            (2, 1, "resolved", 1, 1, 2),
            (1, 3, "dangling", None, None, None),
            (1, 4, "cycle", None, None, None),
            (1, 5, "cycle", None, None, None),
        ]
    )


def test_estimated_headcounts_are_within_five_percent(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    exact_rows = (
        connect_raw_database(data_dir)
        .sql(get_definition("exact_monthly_headcount"))
        .fetchall()
    )
    exact_counts = {
        (month, union_id): counts for month, union_id, *counts in exact_rows
    }
    for row in queries.approx_monthly_headcount(spark, data_dir).collect():
        payslip_count, employee_count = exact_counts.pop((row.mes, row.codigosind))
        assert row.linhas == payslip_count
        assert abs(row.empregados - employee_count) <= max(2, 0.05 * employee_count)
    assert not exact_counts
