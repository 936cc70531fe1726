import json
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tallyhouse.operators.changelog import ChangeLog
from tallyhouse.payroll.dimensions import PAYSLIP, PAYSLIP_KEY
from tallyhouse.streaming import api_logs, ledger, payroll
from tallyhouse.streaming.replay import Feed, replay
from tests.ledger.answers import make_ledger_line, report
from tests.support import to_multiset, make_raw_df

DAY = date(2023, 2, 1)
JANUARY = date(2023, 1, 18)
FEBRUARY = date(2023, 2, 18)


def make_feed(spark, table_name, *batches):
    return Feed(
        spark, table_name, [make_raw_df(spark, table_name, rows) for rows in batches]
    )


def payslips(extract_date, *keys):
    return [dict(zip(PAYSLIP_KEY, key), data_execucao=extract_date) for key in keys]


def replay_with_crashes(job, feed):
    """Apply each micro-batch twice by crashing between its write and its checkpoint commit."""

    def apply_then_crash(batch_df, batch_id):
        job.apply_batch(batch_df, batch_id)
        raise RuntimeError("power cut")

    while feed.deliver():
        with pytest.raises(StreamingQueryException, match="power cut"):
            replace(job, apply_batch=apply_then_crash).catch_up()
        job.catch_up()
    return job.stored()


def test_late_report_does_not_overwrite_newer_report(spark, warehouse):
    def make_response(response_id, property_id, status, body):
        return response_id, property_id, DAY, None, status, body

    feed = make_feed(
        spark,
        "relatorio_respostas",
        [
            make_response(5, 1, 200, "[]"),
            make_response(1, 2, 200, report([make_ledger_line("old")])),
        ],
        [
            make_response(2, 1, 200, report([make_ledger_line("late")])),
            make_response(
                3, 2, 200, report([make_ledger_line("new"), make_ledger_line("new")])
            ),
            make_response(4, 2, 500, "down"),
        ],
    )
    days_df = replay_with_crashes(ledger.refresh_days(warehouse, feed.stream), feed)
    lines_df = ledger.explode_current_lines(days_df).select(
        "id_condominio", "id_resposta", "conta"
    )
    assert to_multiset(lines_df) == to_multiset([(2, 3, "new")] * 2)
    rejected_df = warehouse.rejects("report_answers").read()
    assert to_multiset(rejected_df.select("id_resposta", "resultado")) == to_multiset(
        [(4, "failed")]
    )


def test_totals_count_each_late_and_duplicate_line_exactly_once(spark, warehouse):
    def make_expense(day, amount):
        return {"id_condominio": 1, "data": day, "conta": "2.01", "valor": amount}

    feed = make_feed(
        spark,
        "st_relatorio_receita_despesa",
        [make_expense("2023-02-09", "1")],
        [
            make_expense("2023-02-01", "2"),
            make_expense("2023-02-01", "2"),
            make_expense("2001-01-01", "7"),
        ],
    )
    totals_df = replay_with_crashes(
        ledger.keep_monthly_totals(warehouse, feed.stream), feed
    )
    assert to_multiset(
        totals_df.select("linhas", "total", "ultimo_dia")
    ) == to_multiset([(3, 5, date(2023, 2, 9)), (1, 7, date(2001, 1, 1))])


def test_redelivered_extract_is_stored_once_including_null_keys(spark, warehouse):
    january_rows = payslips(JANUARY, (1, 1, 1), (1, 1, 1), (1, 1, None))
    february_rows = payslips(FEBRUARY, (1, 1, 1), (1, 1, 2), (1, 1, None))
    feed = make_feed(
        spark, "funcpercalculo", february_rows + january_rows, february_rows
    )
    log_df = replay_with_crashes(
        payroll.accumulate_payslips(warehouse, feed.stream), feed
    )
    assert to_multiset(log_df) == to_multiset([(JANUARY, 1, 3, 3), (FEBRUARY, 1, 3, 2)])
    assert PAYSLIP.table(warehouse).read().count() == 5


def test_crash_between_dimension_and_log_writes_creates_no_duplicates(spark, warehouse):
    extract_df = make_raw_df(
        spark, "funcpercalculo", payslips(JANUARY, (1, 1, 1), (1, 1, None))
    )
    PAYSLIP.add_extract(PAYSLIP.table(warehouse), extract_df, JANUARY)
    job = payroll.accumulate_payslips(warehouse, extract_df)
    job.apply_batch(extract_df, 0)
    assert to_multiset(job.stored()) == to_multiset([(JANUARY, 1, 2, 2)])


def test_extract_is_scanned_once_for_count_and_once_for_write(spark, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_row(row):
        rows_read.add(1)
        return row

    job = payroll.accumulate_payslips(
        warehouse, make_raw_df(spark, "funcpercalculo", [])
    )
    for batch_id, extract_date in enumerate([JANUARY, FEBRUARY]):
        extract_df = make_raw_df(
            spark,
            "funcpercalculo",
            payslips(extract_date, (1, 1, 1), (1, 1, 2 + batch_id)),
        )
        job.apply_batch(extract_df.rdd.map(count_row).toDF(extract_df.schema), batch_id)
    assert to_multiset(job.stored()) == to_multiset(
        [(JANUARY, 1, 2, 2), (FEBRUARY, 1, 2, 1)]
    )
    assert rows_read.value == 2 * 4


def test_extract_log_includes_duplicates_null_companies_and_companies_without_inserts(
    spark, warehouse
):
    keys = [(1, 1, 1), (1, 1, 1), (None, 1, 1), (None, None, None)]
    february_rows = payslips(FEBRUARY, *keys, (2, 1, 1), (2, 1, 1))
    feed = make_feed(
        spark, "funcpercalculo", [], payslips(JANUARY, *keys), february_rows
    )
    log_df = replay(payroll.accumulate_payslips(warehouse, feed.stream), feed)
    assert to_multiset(log_df) == to_multiset(
        [
            (JANUARY, 1, 2, 2),
            (JANUARY, None, 2, 2),
            (FEBRUARY, 1, 2, 0),
            (FEBRUARY, None, 2, 2),
            (FEBRUARY, 2, 2, 2),
        ]
    )


def test_extract_log_reflects_rows_already_loaded_by_another_job(spark, warehouse):
    loaded_df = make_raw_df(spark, "funcpercalculo", payslips(JANUARY, (1, 1, 1)))
    incoming_df = make_raw_df(spark, "funcpercalculo", payslips(JANUARY, (2, 1, 1)))
    PAYSLIP.add_extract(PAYSLIP.table(warehouse), loaded_df, JANUARY)
    job = payroll.accumulate_payslips(warehouse, incoming_df)
    job.apply_batch(incoming_df, 0)
    assert to_multiset(job.stored()) == to_multiset(
        [(JANUARY, 1, 0, 1), (JANUARY, 2, 1, 0)]
    )


def test_headcount_deduplicates_employees_across_periods_and_batches(spark, warehouse):
    period = {"codigoempresa": 1, "datainicialfolha": DAY, "data_execucao": JANUARY}
    periods_df = make_raw_df(
        spark, "periodocalculo", [period | {"codigopercalculo": n} for n in (1, 2)]
    )
    feed = make_feed(
        spark,
        "funcpercalculo",
        payslips(JANUARY, (1, 1, 1), (1, 9, 3)),
        payslips(FEBRUARY, (1, 2, 1), (1, 2, 2), (1, 2, None)),
    )
    job = payroll.maintain_billable_headcount(warehouse, feed.stream, periods_df)
    assert to_multiset(replay_with_crashes(job, feed)) == to_multiset([(1, DAY, 2)])


def test_running_failure_monitor_assigns_responses_to_time_windows(spark, warehouse):
    start = datetime(2023, 3, 19, 23, 55)
    end = datetime(2023, 3, 20)
    responses = [
        (start, 200),
        (datetime(2023, 3, 19, 23, 59, 59, 999_999), None),
        (end, 500),
    ]
    rows = [
        {"recebido_em": received_at, "status": status}
        for received_at, status in responses
    ]
    feed = make_feed(spark, "relatorio_respostas", rows)
    job = api_logs.monitor_failure_rates(warehouse, {"ledger": feed.stream})
    feed.deliver()
    query = job.start(every="100 milliseconds")
    query.processAllAvailable()
    query.stop()
    assert to_multiset(job.stored().drop("origem")) == to_multiset(
        [(start, 2, 1, 1, 0.5), (end, 1, 1, 0, 1.0)]
    )


def test_contract_state_keeps_latest_document_and_counts_all_versions(spark, warehouse):
    def make_detail_response(response_id, body):
        return response_id, "a", "ConsultarContrato", "7", None, 200, body

    latest_body = json.dumps(
        {"contratoCadastro": {"itensContrato": {}, "unknown": None}}
    )
    older_body = json.dumps(
        {"contratoCadastro": {"cabecalho": {"cNumCtr": "1"}, "itensContrato": []}}
    )
    feed = make_feed(
        spark,
        "contratos_respostas",
        [make_detail_response(5, latest_body)],
        [
            make_detail_response(1, older_body),
            make_detail_response(2, older_body),
            make_detail_response(9, '{"contratoCadastro": []}'),
        ],
    )
    state_df = replay_with_crashes(
        api_logs.keep_contract_state(warehouse, feed.stream), feed
    )
    assert to_multiset(state_df) == to_multiset(
        [("a", "7", 5, None, None, 3, latest_body)]
    )
    assert to_multiset(
        warehouse.rejects("contract_answers").read().select("id_resposta")
    ) == to_multiset([(9,)])


def count_heads(warehouse, arrivals):
    period = {"codigopercalculo": 1, "datainicialfolha": DAY, "data_execucao": JANUARY}
    periods = [period | {"codigoempresa": n} for n in range(1000)]
    return payroll.maintain_billable_headcount(
        warehouse, arrivals, make_raw_df(warehouse.spark, "periodocalculo", periods)
    )


def test_headcount_avoids_broadcast_joins_even_for_small_files(
    spark, warehouse, monkeypatch
):
    plans, original_add = [], ChangeLog.add

    def capture_plan_and_add(changelog, target, batch_id, changes):
        plans.append(changes._jdf.queryExecution().executedPlan().toString())
        return original_add(changelog, target, batch_id, changes)

    monkeypatch.setattr(ChangeLog, "add", capture_plan_and_add)
    batches = payslips(JANUARY, (1, 1, 1)), payslips(FEBRUARY, (1, 1, 1), (1, 1, 2))
    feed = make_feed(spark, "funcpercalculo", *batches)
    assert to_multiset(
        replay(count_heads(warehouse, feed.stream), feed)
    ) == to_multiset([(1, DAY, 2)])
    assert any("Join" in plan for plan in plans)
    assert not any("BroadcastExchange" in plan for plan in plans)


@pytest.mark.parametrize(
    "open_job, source",
    [
        (ledger.refresh_days, "relatorio_respostas"),
        (ledger.keep_monthly_totals, "st_relatorio_receita_despesa"),
        (api_logs.keep_contract_state, "contratos_respostas"),
        (count_heads, "funcpercalculo"),
    ],
)
def test_batch_writes_only_changed_rows(spark, warehouse, open_job, source):
    def make_source_row(key, version):
        """Build a row usable for any source; fields outside the source's schema are ignored."""
        body = "[]" if source == "relatorio_respostas" else '{"contratoCadastro": {}}'
        return (
            {"id_resposta": version, "status": 200, "corpo": body, "dia": DAY}
            | {"id_condominio": key, "data": str(DAY), "conta": "2.1", "valor": "1"}
            | {"empresa": "a", "chamada": "ConsultarContrato", "chave": str(key)}
            | dict(zip(PAYSLIP_KEY, (key, 1, version)))
        )

    batches = [make_source_row(key, 1) for key in range(1000)], [
        make_source_row(key, 2) for key in range(10)
    ]
    feed = make_feed(spark, source, *batches)
    job = open_job(warehouse, feed.stream)
    row_counts = []
    while feed.deliver():
        job.catch_up()
        files = Path(warehouse.root).rglob("*.parquet")
        row_counts.append(sum(pq.read_metadata(file).num_rows for file in files))
    assert row_counts[1] - row_counts[0] == row_counts[0] / 100
    assert job.stored().count() == 1000
