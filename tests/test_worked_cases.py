"""Test report queries on small synthetic datasets against hand-calculated results."""

import json
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.catalog import discover_queries
from tallyhouse.sources.raw import SCHEMAS
from tests.support import to_multiset

DEC = date(2022, 12, 1)
JAN = date(2023, 1, 1)
FEB = date(2023, 2, 1)
FIRST, SECOND, LATEST = (date(2023, month, 18) for month in (1, 2, 3))

# Columns populated by the test cases, in tuple order. All other columns are null.
POPULATED_COLUMNS = {
    "empresa": "codigoempresa nomeempresa",
    "empresasegmento": """codigoempresa codigosegmento observacaosegmento datafimsegmento
        datainiciosegmento""",
    "periodocalculo": "codigoempresa codigopercalculo datainicialfolha data_execucao",
    "funcpercalculo": """codigoempresa codigopercalculo codigofunccontr data_execucao seqcalculo
        datapgtofolha""",
    "terceiropgto": "codigoempresa codigoterc compet seq valororigemgps percgps",
    "contratos_respostas": "id_resposta empresa chamada chave status corpo",
    "st_condominio": "id_condominio_cond st_uf_uf st_cidade_cond st_cpf_cond",
    "st_relatorio_receita_despesa": "id_condominio data conta valor",
    "relatorio_respostas": "id_resposta id_condominio dia status corpo",
    "view_empresas": "codigofolha cnpj",
}


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query_name, **tables):
        for table, columns in POPULATED_COLUMNS.items():
            rows = [dict(zip(columns.split(), row)) for row in tables.get(table, [])]
            schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{table}.parquet"
            )
        return discover_queries()[query_name](spark, str(tmp_path))

    return run_query


def test_late_payslips_include_only_employees_first_seen_after_billing_run(run):
    result = run(
        "billing_late_payslips",
        periodocalculo=[(1, 1, JAN, SECOND), (1, 2, FEB, LATEST)],
        funcpercalculo=[
            (1, 1, 1, SECOND),
            (1, 1, 1, LATEST),
            (1, 1, 2, LATEST),
            (1, 2, 3, LATEST),
        ],
    )
    assert to_multiset(result) == to_multiset([(1, JAN, 1, 1)])


def test_quantity_swings_flag_doubling_but_not_50_percent_increase(run):
    headcounts = {(1, 1): 1, (1, 2): 4, (2, 1): 2, (2, 2): 3}
    result = run(
        "billing_quantity_swings",
        empresa=[(1, "One"), (2, "Two")],
        empresasegmento=[(1, 19, "Contrato:7,CNPJ:11"), (2, 19, "Contrato:8,CNPJ:22")],
        periodocalculo=[
            (*period, [JAN, FEB][period[1] - 1], LATEST) for period in headcounts
        ],
        funcpercalculo=[
            (*period, n, LATEST)
            for period in headcounts
            for n in range(headcounts[period])
        ],
    )
    assert to_multiset(result) == to_multiset([("tenant_a", "One", "7", "11", 2, 4)])


def test_classifies_unbilled_companies_by_reason(run):
    result = run(
        "unbilled_payroll_companies",
        empresa=[(n, "name") for n in range(1, 7)],
        empresasegmento=[
            (1, 19),
            (2, 15),
            (3, 14, None, datetime(2023, 2, 1)),
            (4, 14, None, datetime(2023, 1, 31, 23)),
            (5, 3),
        ],
        periodocalculo=[(2, 1, FEB, SECOND), (3, 1, JAN, SECOND), (3, 1, FEB, LATEST)],
        funcpercalculo=[(2, 1, 1, LATEST), (2, 1, 1, SECOND), (3, 1, 1, LATEST)],
        terceiropgto=[(n, 1, FEB, 11) for n in (1, 3, 4, 5, 9)] + [(5, 11, FEB, 1)],
    )
    assert to_multiset(result.drop("nomeempresa")) == to_multiset(
        [
            (2, 1, 0, "exempt"),
            (3, 0, 1, "ending"),
            (4, 0, 1, "closed"),
            (5, 0, 2, "never_enrolled"),
        ]
    )


def make_contract_response(number, *items):
    headers = [dict(zip(("codServico", "quant", "valorUnit"), item)) for item in items]
    sections = {
        "itensContrato": [{"itemCabecalho": header} for header in headers],
        "infAdic": {},
    }
    return {"contratoCadastro": {"cabecalho": {"cNumCtr": number}} | sections}


API_RESPONSES = [
    ("ListarCadastroServico", "FOLHA", {"cadastros": [{"intListar": {"nCodServ": 9}}]}),
    ("ListarContratos", "11", {"contratoCadastro": [{"cabecalho": {"nCodCtr": 70}}]}),
    (
        "ConsultarContrato",
        "70",
        make_contract_response("7", (9, 5, 1.255), (4, 3, 2), (9, "5", 1)),
    ),
    (
        "ConsultarContrato",
        "80",
        make_contract_response("8", (9, 1.004), (9, 1.001), (9, None), (4, 50)),
    ),
    ("ConsultarContrato", "90", make_contract_response("9", (4, 1))),
]
ONE_IDLE_CLIENT = {
    "empresa": [(1, "One")],
    "empresasegmento": [(1, 19, "Contrato:7,CNPJ:11")],
    "contratos_respostas": [
        (n, "tenant_a", api_method, key, 200, json.dumps(body))
        for n, (api_method, key, body) in enumerate(API_RESPONSES)
    ],
}


def test_reports_contracts_with_payslip_items_and_no_matching_fact(run):
    result = run("contracts_without_fact", **ONE_IDLE_CLIENT)
    assert to_multiset(result) == to_multiset(
        [("tenant_a", "80", "8", 3, Decimal("2.01"))]
    )


def test_updates_only_payslip_items_to_minimum_billed_quantity(run):
    assert to_multiset(
        run("contract_item_changes", **ONE_IDLE_CLIENT).drop("empresa")
    ) == to_multiset(
        [
            (70, 0, 9, 5, 2, Decimal("1.26"), Decimal("-3.78")),
            (70, 1, 4, 3, 3, 2, 0),
            (70, 2, 9, None, 2, 1, None),
        ]
    )


def test_segment_audit_compares_effective_dated_and_open_memberships(run):
    ended = (1, 14, None, datetime(2023, 1, 1, 8), datetime(2022, 12, 31, 23))
    future = (2, 14, None, None, datetime(2023, 2, 28, 12))
    result = run(
        "segment_validity_audit", empresasegmento=[ended, future, future, (None, 14)]
    )
    by_month = {row.mes: row[2:] for row in result.collect()}
    assert len(by_month) == 12 and by_month[date(2022, 11, 1)] == (0, 1, 0, 1)
    assert [by_month[month] for month in (DEC, JAN, FEB)] == [(1, 1, 1, 1)] * 2 + [
        (1, 1, 0, 0)
    ]


def test_drift_compares_only_first_and_latest_extracts(run):
    versions = {
        1: [(FIRST, 1), (SECOND, 2), (LATEST, 1)],
        2: [(SECOND, None), (LATEST, 1), (LATEST, 3)],
        3: [(FIRST, 4), (SECOND, 5)],
        4: [(FIRST, None), (LATEST, None)],
        None: [(FIRST, 1)],
    }
    payslips = [
        (1, 1, employee, *version)
        for employee in versions
        for version in versions[employee]
    ]
    assert to_multiset(
        run("payslip_version_drift", funcpercalculo=payslips)
    ) == to_multiset(
        [
            (1, 1, 2, SECOND, None, 3, "recalculated"),
            (1, 1, 3, FIRST, 4, None, "removed"),
        ]
    )


def test_counts_joiners_and_leavers_through_month_after_last_payroll(run):
    period_employee_pairs = [(1, 1), (1, 2), (2, 2), (2, 2), (2, 3), (2, 4), (3, 9)]
    result = run(
        "payroll_headcount_movement",
        periodocalculo=[
            (1, 1, DEC, LATEST),
            (1, 2, JAN, LATEST),
            (1, 3, date(2023, 2, 2), LATEST),
        ],
        funcpercalculo=[(1, *pair, LATEST) for pair in period_employee_pairs]
        + [(1, 1, 8, SECOND)],
    )
    assert to_multiset(result) == to_multiset(
        [(1, DEC, 2, 2, 0), (1, JAN, 3, 2, 1), (1, FEB, 0, 0, 3)]
    )


def test_deduplicates_payments_keeping_max_amount(run):
    payments = [
        (1, 1, FEB, 1, "100.005", "11"),
        (1, 1, FEB, 1, "99", "20"),
        (1, 1, date(2023, 2, 15), 1, " 0.50 ", "1"),
        (1, 2, FEB, 1, "1,5", "11"),
        (1, 3, FEB, None, "7", "11"),
    ]
    result = run("contractor_monthly_totals", terceiropgto=payments)
    assert to_multiset(result) == to_multiset(
        [(1, FEB, 2, 3, Decimal("100.51"), Decimal("11.01"))]
    )


def test_flags_mismatched_and_missing_subtotals(run):
    account_amounts = zip(
        ["2", "2.1", "2.01", "2.1.1", "2.1.1", "1.5"], ["9", "4", "5", "1", "2", "7"]
    )
    ledger_rows = [
        (1, str(FEB), *entry)
        for entry in [*account_amounts, ("2..1", "50"), ("2.2", "x")]
    ]
    result = run("ledger_subtotal_check", st_relatorio_receita_despesa=ledger_rows)
    assert to_multiset(result) == to_multiset(
        [(1, FEB, "2.1", 4, 3, 1), (1, FEB, "1", None, 7, 1)]
    )
