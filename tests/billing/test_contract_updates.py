import json
from pathlib import Path

import pytest
from pyspark import TaskContext

from tallyhouse.billing import api as calls
from tallyhouse.billing import exports, outcomes
from tallyhouse.billing.outbox import OUTBOX, send_outbox
from tallyhouse.billing.tenants import TENANTS
from tallyhouse.plans.billing_month import update_contracts
from tallyhouse.sources.api import HttpConnection, RecordedConnection
from tallyhouse.sources.warehouse import Warehouse
from tests.support import SpyConnection, to_multiset, make_df, make_raw_df

SERVICE_ID = 900
FACTS_SCHEMA = "empresa string, cliente string, contrato string, cnpj string, folhas_apuradas bigint"
AUDIT_SCHEMA = """empresa string, cnpj_cpf string, contrato string, folhas bigint, status string,
    etapa string, detalhe string"""


def make_list_response(*contract_ids):
    headers = [
        {"nCodCtr": contract_id, "cNumCtr": f"listed {contract_id}"}
        for contract_id in contract_ids
    ]
    return json.dumps(
        {"contratoCadastro": [{"cabecalho": header} for header in headers]}
    )


def make_contract_response(number="1", service=SERVICE_ID, without=None):
    sections = {
        "cabecalho": {"cNumCtr": number, "unknown": None},
        "itensContrato": [
            {
                "itemCabecalho": {"codServico": service, "unknown": []},
                "itemOutrasInf": {"a": 1},
            },
            {
                "itemCabecalho": {"codServico": str(SERVICE_ID), "quant": 3},
                "itemOutrasInf": None,
            },
            None,
        ],
        "infAdic": None,
        "envio": {"unknown": "dropped"},
    }
    sections.pop(without, None)
    return json.dumps({"contratoCadastro": sections})


# Mock responses. Each tax id is named after the scenario its fact exercises.
LIST_RESPONSES = {
    "first of two": make_list_response(2, 1),
    "one detail fails": make_list_response(3, 4),
    "broken list": make_list_response(1)[:-2],
    "broken detail": make_list_response(1, 5),
    "no section": make_list_response(6),
    "other number": make_list_response(7),
    "no contracts": make_list_response(),
    "no item": make_list_response(8),
    "refused": make_list_response(9),
    "shared": make_list_response(10),
}
DETAIL_RESPONSES = dict.fromkeys([1, 2, 4, 9, 10], make_contract_response()) | {
    5: "{}",
    6: make_contract_response(without="infAdic"),
    7: make_contract_response(number="1 "),
    8: make_contract_response(service=901),
}
API_RESPONSES = [
    (
        calls.LIST_SERVICES,
        "FOLHA",
        200,
        '{"cadastros": [{"intListar": {"nCodServ": 900}}]}',
    ),
    (calls.LIST_CONTRACTS, "list fails", 503, "maintenance"),
    *(
        (calls.LIST_CONTRACTS, tax_id, 200, body)
        for tax_id, body in LIST_RESPONSES.items()
    ),
    *(
        (calls.GET_CONTRACT, str(contract_id), 200, body)
        for contract_id, body in DETAIL_RESPONSES.items()
    ),
    *(
        (calls.UPSERT_CONTRACT, str(contract_id), 200, "{}")
        for contract_id in DETAIL_RESPONSES
    ),
    (calls.UPSERT_CONTRACT, "9", 500, "locked"),
]


def make_spy_api(spark, lifetime=None):
    rows = [
        (n, "tenant_a", *response[:2], None, *response[2:])
        for n, response in enumerate(API_RESPONSES)
    ]
    connection = RecordedConnection(
        make_raw_df(spark, "contratos_respostas", rows), calls.REQUEST_KEY
    )
    return calls.BillingApi.offline(SpyConnection(connection, lifetime), TENANTS)


def get_sent_payloads(api, call):
    return [
        json.loads(request.payload)
        for request in api.connection.requests()
        if request.chamada == call
    ]


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    tax_ids = [*LIST_RESPONSES, "shared", "list fails", None]
    facts = [
        ("tenant_a", f"client {n}", "1", tax_id, 5) for n, tax_id in enumerate(tax_ids)
    ]
    facts.append(("tenant_b", "client", "1", "no service", 5))
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("run")))
    api = make_spy_api(spark)
    return api, update_contracts(
        warehouse, make_df(spark, FACTS_SCHEMA, facts), api, TENANTS, batches=1
    )


def test_audit_records_first_failed_step_per_fact(finished):
    _, audit_df = finished
    assert to_multiset(
        audit_df.select("cnpj_cpf", "contrato", "folhas", "status", "etapa")
    ) == to_multiset(
        [
            ("first of two", "1", 5, "updated", None),
            ("one detail fails", "1", 5, "updated", None),
            ("one detail fails", "listed 3", None, "failed", "get_contract"),
            ("no service", "1", 5, "failed", "lookup_service"),
            ("list fails", "1", 5, "failed", "list_contracts"),
            (None, "1", 5, "failed", "list_contracts"),
            ("broken list", "1", 5, "failed", "parse"),
            ("broken detail", "1", 5, "failed", "parse"),
            ("no section", "1", 5, "failed", "parse"),
            ("other number", "1", 5, "failed", "match_contract"),
            ("no contracts", "1", 5, "failed", "match_contract"),
            ("shared", "1", 5, "failed", "conflict"),
            ("shared", "1", 5, "failed", "conflict"),
            ("no item", "1", 5, "failed", "match_item"),
            ("refused", "1", 5, "failed", "upsert"),
        ]
    )


def test_every_failure_has_error_detail(finished):
    _, audit_df = finished
    details = {
        row.cnpj_cpf: row.detalhe
        for row in audit_df.filter("status = 'failed'").collect()
    }
    assert all(details.values())
    assert details["refused"] == "HTTP 500: locked"
    assert details["list fails"] == "HTTP 503: maintenance"


def test_requests_are_deduplicated_and_wrapped_in_envelope(finished):
    api, _ = finished
    keys = to_multiset(
        (request.empresa, request.chamada, request.chave)
        for request in api.connection.requests()
    )
    assert set(keys.values()) == {1}
    assert {key for _, call, key in keys if call == calls.UPSERT_CONTRACT} == {
        "2",
        "4",
        "9",
    }
    for call, parameter in [
        (calls.LIST_SERVICES, {"cCodigo": "FOLHA"}),
        (calls.LIST_CONTRACTS, {"filtrar_cnpj_cpf": "shared"}),
        (calls.GET_CONTRACT, {"contratoChave": {"nCodCtr": 10}}),
    ]:
        assert {"call": call, "param": [parameter]} in get_sent_payloads(api, call)


def test_upsert_payload_changes_only_patched_fields(finished):
    api, _ = finished
    expected = {
        "cabecalho": {"cNumCtr": "1", "unknown": None},
        "itensContrato": [
            {"itemCabecalho": {"codServico": SERVICE_ID, "unknown": [], "quant": 5}},
            {"itemCabecalho": {"codServico": str(SERVICE_ID), "quant": 3}},
            None,
        ],
        "infAdic": None,
    }
    assert [
        payload["param"] for payload in get_sent_payloads(api, calls.UPSERT_CONTRACT)
    ] == [[expected]] * 3


def test_rerun_does_not_resend_and_reports_changed_quantity(spark, warehouse):
    api = make_spy_api(spark)
    for quantity in (5, 6):
        facts_df = make_df(
            spark, FACTS_SCHEMA, [("tenant_a", "client", "1", "first of two", quantity)]
        )
        audit_df = update_contracts(warehouse, facts_df, api, TENANTS, batches=1)
    assert len(get_sent_payloads(api, calls.UPSERT_CONTRACT)) == 1
    assert to_multiset(audit_df.select("folhas", "status", "etapa")) == to_multiset(
        [(6, "failed", "upsert")]
    )


def test_restart_sends_only_contracts_without_receipts(spark, warehouse):
    contract_ids = range(1, 11)
    rows = [
        {"empresa": "tenant_a", "id_contrato": n, "documento": "{}"}
        for n in contract_ids
    ]
    warehouse.table(OUTBOX).replace(make_df(spark, OUTBOX.columns, rows))
    failing_api = make_spy_api(spark, lifetime=1)
    healthy_api = make_spy_api(spark)
    with pytest.raises(ConnectionError):
        send_outbox(warehouse, failing_api, batches=3)
    receipts_df = send_outbox(warehouse, healthy_api, batches=2)

    sent_before = failing_api.connection.requests()
    sent_after = healthy_api.connection.requests()
    assert sent_before and sent_after
    assert sorted(request.id_contrato for request in sent_before + sent_after) == list(
        contract_ids
    )
    accepted_ids = set(DETAIL_RESPONSES) - {9}
    assert to_multiset(receipts_df.select("id_contrato", "aceito")) == to_multiset(
        (n, n in accepted_ids) for n in contract_ids
    )


def test_task_retry_writes_one_receipt_per_contract(spark, warehouse):
    sent_bodies = []

    def flaky_transport(url, headers, body, timeout):
        sent_bodies.append(body)
        if TaskContext.get().attemptNumber() == 0 and len(sent_bodies) > 150:
            raise SystemError("executor lost")
        return 200, "{}"

    rows = [
        {"empresa": "tenant_a", "id_contrato": n, "documento": "{}"} for n in range(400)
    ]
    warehouse.table(OUTBOX).replace(make_df(spark, OUTBOX.columns, rows))
    api = calls.BillingApi.offline(
        HttpConnection(2, transport=flaky_transport), TENANTS
    )
    receipts_df = send_outbox(warehouse, api, batches=1)
    assert to_multiset(receipts_df.select("id_contrato", "aceito")) == to_multiset(
        (n, True) for n in range(400)
    )


def test_reports_round_trip_arbitrary_text(spark, warehouse):
    texts = [
        None,
        "",
        " ",
        ' a,"b" ',
        "one\ntwo",
        "cr\r",
        "a\r\nb",
        "São",
        "\\N",
        "\\",
        '""',
        "#",
    ]
    rows = [
        ("a", text, text, None, "failed", "parse", text)
        for text in [*texts, "", "cnpj_cpf"]
    ]
    rows += [(tenant, None, None, 5, "updated", None, None) for tenant in "ab"]
    audit_df = make_df(spark, AUDIT_SCHEMA, rows)
    exports.export_reports(warehouse, audit_df)
    assert to_multiset(
        exports.read_reports(warehouse).select(audit_df.columns)
    ) == to_multiset(rows)


def test_export_removes_stale_failure_reports(spark, warehouse):
    updated = [(tenant, "1", "2", 5, "updated", None, None) for tenant in "ab"]
    failed = [(tenant, "1", "2", 5, "failed", "parse", "why") for tenant in "ab"]
    for rows in (updated + failed, updated + failed[:1]):
        exports.export_reports(warehouse, make_df(spark, AUDIT_SCHEMA, rows))

    export_dir = Path(warehouse.root, exports.EXPORTS)
    reports = sorted(
        str(file.parent.relative_to(export_dir)) for file in export_dir.rglob("*.csv")
    )
    assert reports == ["a/failed", "a/updated", "b/updated"]
    (file,) = export_dir.glob("a/failed/*.csv")
    assert file.read_text() == "cnpj_cpf,contrato,detalhe,etapa\n1,2,why,parse\n"
    summary_df = outcomes.summarise_outcomes(exports.read_reports(warehouse))
    assert to_multiset(summary_df) == to_multiset(
        [("a", 1, 5, 1, True), ("b", 1, 5, 0, False)]
    )

    exports.export_reports(warehouse, make_df(spark, AUDIT_SCHEMA, []))
    assert (
        not list(export_dir.rglob("*.csv"))
        and exports.read_reports(warehouse).isEmpty()
    )


def test_batches_are_sent_without_rescanning_outbox(spark, warehouse, monkeypatch):
    original_upsert = calls.BillingApi.upsert_contracts
    files_read = set()

    def spy_upsert(api, batch_df):
        files_read.update(batch_df.inputFiles())
        return original_upsert(api, batch_df)

    monkeypatch.setattr(calls.BillingApi, "upsert_contracts", spy_upsert)
    rows = [
        {"empresa": "tenant_a", "id_contrato": n, "documento": "{}"} for n in range(20)
    ]
    outbox_df = warehouse.table(OUTBOX).replace(make_df(spark, OUTBOX.columns, rows))
    assert send_outbox(warehouse, make_spy_api(spark), batches=4).count() == 20
    assert len(files_read) == 4 and files_read.isdisjoint(outbox_df.inputFiles())
