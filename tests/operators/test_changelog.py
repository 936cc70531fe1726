from pyspark.sql import functions as F

from tallyhouse.operators.changelog import ChangeLog
from tests.support import to_multiset, make_df

COUNTS = ChangeLog(
    "counts",
    "key int, n bigint",
    lambda df: df.groupBy("key").agg(F.sum("n").alias("n")),
    2,
)


def test_batch_replay_is_idempotent_across_compactions(spark, warehouse):
    assert COUNTS.read(warehouse).isEmpty()
    for batch_id in range(7):
        for _ in range(2):
            COUNTS.add(
                warehouse,
                batch_id,
                make_df(spark, COUNTS.columns, [(None, 1), (batch_id % 2, 10)]),
            )
    assert to_multiset(COUNTS.read(warehouse)) == to_multiset(
        [(None, 7), (0, 40), (1, 30)]
    )
    assert COUNTS.table(warehouse).slices() == ["3", "5", "6"]
