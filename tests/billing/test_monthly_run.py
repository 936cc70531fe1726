import json

import pytest

from tallyhouse.billing import facts, queries
from tallyhouse.billing.tenants import TENANTS
from tallyhouse.definitions import get_definition
from tallyhouse.payroll.archive import RUN_DATE
from tallyhouse.plans.billing_month import EmptyMonthError, run_billing_month
from tests.support import assert_matches_sql, make_raw_df, connect_raw_database


def scalars(value):
    if isinstance(value, dict):
        value = list(value.values())
    return sum(map(scalars, value)) if isinstance(value, list) else 1


def test_audit_matches_sql_definition(spark, battered_dir):
    audit_df = queries.billing_monthly_run(spark, battered_dir)
    assert (
        assert_matches_sql(
            audit_df.drop("detalhe"), get_definition("billing_audit"), battered_dir
        )
        > 0
    )


def test_outbox_matches_reference_implementation(spark, data_dir):
    def run_sql_definition(name):
        return connect_raw_database(data_dir).sql(get_definition(name)).fetchall()

    services = {
        (tenant, code): service_id
        for tenant, code, service_id in run_sql_definition("service_code_lookup")
    }
    details = {
        (tenant, key): body
        for tenant, key, _, body in run_sql_definition("contract_details")
    }
    expected = {}
    for tenant, contract_id, key, quantity, items, changed in run_sql_definition(
        "outbox_contracts"
    ):
        contract = json.loads(details[tenant, key])
        document = {
            name: contract[name] for name in ("cabecalho", "itensContrato", "infAdic")
        }
        for item in document["itensContrato"]:
            item.pop("itemOutrasInf", None)
            header = item["itemCabecalho"]
            if header["codServico"] == services[tenant, "FOLHA"]:
                header["quant"] = quantity
        expected[tenant, contract_id] = (
            quantity,
            items,
            changed,
            scalars(document),
            document,
        )

    outbox_rows = queries.contract_patch_outbox(spark, data_dir).collect()
    assert len(outbox_rows) == len(expected) > 0
    assert {
        row[:2]: (*row[2:-1], json.loads(row.documento)) for row in outbox_rows
    } == expected


def test_empty_month_fails_before_any_api_call(spark, warehouse):
    sources = {
        dimension.source: make_raw_df(spark, dimension.source, [])
        for dimension in facts.DIMENSIONS
    }
    with pytest.raises(EmptyMonthError, match="2023-02"):
        run_billing_month(warehouse, sources, None, TENANTS, RUN_DATE)
