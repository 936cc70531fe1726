"""Tables stored as change logs, so a batch's write cost is proportional to its changes."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.sources.warehouse import Table, TableSpec, Warehouse


@dataclass(frozen=True)
class ChangeLog:
    """A table stored as one slice of changed rows per numbered batch.

    ``fold`` reduces changes to one row per key. It must be safe to reapply to its own output, as
    when taking the latest row or summing values.
    """

    name: str
    columns: str
    fold: Callable[[DataFrame], DataFrame]
    fan_in: int = 16

    def table(self, warehouse: Warehouse) -> Table:
        """Return the table that stores the changes."""
        return warehouse.table(TableSpec(self.name, self.columns))

    def read(self, warehouse: Warehouse) -> DataFrame:
        """Return the current row for each key."""
        changes_df = self.table(warehouse).read()
        return self.fold(changes_df).select(*changes_df.columns)

    def add(
        self, warehouse: Warehouse, batch_id: int, changes_df: DataFrame
    ) -> DataFrame:
        """Write and return the next batch's changes. Rerunning the last batch overwrites it."""
        table = self.table(warehouse)
        self._compact(table, batch_id)
        return table.replace_slice(str(batch_id), changes_df)

    def _compact(self, table: Table, batch_id: int) -> None:
        """Run tiered compaction, merging every ``fan_in`` completed slices of a tier into one.

        Both write amplification and slices opened per read are logarithmic in the batch count.
        """
        span = 1
        while batch_id and batch_id % (span * self.fan_in) == 0:
            span *= self.fan_in
        to_compact = [
            name for name in table.slices() if batch_id - span <= int(name) < batch_id
        ]
        if len(to_compact) > 1:
            table.replace_slice(
                str(batch_id - 1),
                self.fold(table.read(to_compact)),
                absorbing=to_compact,
            )
