"""Send contract updates through an outbox so that an interrupted run can resume."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallyhouse.billing.answers import error_message
from tallyhouse.billing.api import BillingApi
from tallyhouse.billing.matching import CONTRACT_ID
from tallyhouse.operators.batches import split_into_materialized_batches
from tallyhouse.sources.api import is_successful
from tallyhouse.sources.warehouse import TableSpec, Warehouse

OUTBOX = TableSpec(
    "state/contract_outbox",
    """empresa string, id_contrato bigint, folhas bigint, itens bigint, itens_alterados bigint,
    valores bigint, documento string""",
)
RECEIPTS = TableSpec(
    "state/contract_receipts",
    """empresa string, id_contrato bigint, folhas bigint, status_http int, aceito boolean,
    erro string""",
)


def send_outbox(
    warehouse: Warehouse, api: BillingApi, batches: int, stop_after: int | None = None
) -> DataFrame:
    """Send the outbox contracts that have no receipt yet, and return all receipts.

    Receipts, including rejections, are written after each batch. An interrupted batch is resent,
    which is safe because upserts set an absolute quantity and are idempotent. ``stop_after`` limits
    the number of batches sent, for example to review the first few before sending the rest.
    """
    outbox = warehouse.table(OUTBOX).read()
    receipts = warehouse.table(RECEIPTS)
    pending = outbox.select(*CONTRACT_ID, "folhas", "documento").join(
        receipts.read(), CONTRACT_ID, "left_anti"
    )
    receipt_cols = {
        "status_http": col("status"),
        "aceito": is_successful(),
        "erro": error_message(),
    }
    for batch in split_into_materialized_batches(pending, CONTRACT_ID, batches)[
        :stop_after
    ]:
        receipts.append(api.upsert_contracts(batch).withColumns(receipt_cols))
    return receipts.read()
