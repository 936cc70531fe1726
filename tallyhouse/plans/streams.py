"""Factory for the named streaming jobs, connecting each to its raw source tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tallyhouse.payroll.dimensions import PAY_PERIOD
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import api_logs, ledger, payroll
from tallyhouse.streaming.jobs import StreamJob, read_raw_stream

STREAMS = (
    "ledger-days",
    "ledger-totals",
    "payslips",
    "headcount",
    "contracts",
    "api-failures",
)


def create_stream_job(
    warehouse: Warehouse, name: str, input_dirs: Mapping[str, str]
) -> StreamJob:
    """Create an unstarted job from ``STREAMS``. ``input_dirs`` maps raw tables to directories."""

    def read_stream(table: str) -> DataFrame:
        return read_raw_stream(warehouse.spark, input_dirs[table], table)

    match name:
        case "ledger-days":
            return ledger.refresh_days(warehouse, read_stream("relatorio_respostas"))
        case "ledger-totals":
            return ledger.keep_monthly_totals(
                warehouse, read_stream("st_relatorio_receita_despesa")
            )
        case "payslips":
            return payroll.accumulate_payslips(warehouse, read_stream("funcpercalculo"))
        case "headcount":
            periods = PAY_PERIOD.table(warehouse).read()
            return payroll.maintain_billable_headcount(
                warehouse, read_stream("funcpercalculo"), periods
            )
        case "contracts":
            return api_logs.keep_contract_state(
                warehouse, read_stream("contratos_respostas")
            )
        case "api-failures":
            log_tables = {
                "ledger": "relatorio_respostas",
                "billing": "contratos_respostas",
            }
            return api_logs.monitor_failure_rates(
                warehouse, {api: read_stream(log_tables[api]) for api in log_tables}
            )
        case _:
            raise ValueError(f"There is no stream {name!r}; choose from {STREAMS}")
