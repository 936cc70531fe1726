import random
from itertools import product

import pytest
from pyspark.sql.functions import col, md5, when

from tallyhouse.operators import joins
from tallyhouse.session import configured
from tests.support import to_multiset, make_df

LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.mark.parametrize(
    "join, rows", [(joins.lookup, 60_000), (joins.without_keys, 20_000)]
)
def test_skewed_join_key_is_split_across_tasks(spark, join, rows):
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id")).alias("key")
    facts_df = spark.range(0, 60_000, numPartitions=8).select(
        skewed_key, md5(col("id").cast("string"))
    )
    lookup_df = spark.range(30_000).groupBy((col("id") * 2).alias("key")).count()
    with configured(spark, LARGE_TABLE_CONF):
        joined_df = join(facts_df, lookup_df, ["key"])
        assert len(joined_df.collect()) == rows
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_as_of_join_matches_brute_force_search(spark):
    choice = random.Random(1).choice
    keys = [None, 1, 1, 1, *range(2, 30)]
    days = [None, *range(12)]
    events = [(choice(keys), choice(days)) for _ in range(300)]
    changes = [
        (choice(keys), choice(days), choice([None, 1, 2, 3])) for _ in range(150)
    ]

    def get_value_as_of(key, day):
        candidates = [
            (d, v or 0)
            for k, d, v in changes
            if k == key and d is not None and d <= day
        ]
        return max(candidates, default=(0, 0))[1] or None

    joined_df = joins.as_of_join(
        make_df(spark, "key int, day int", events),
        make_df(spark, "key int, day int, value int", changes),
        ["key"],
        "day",
        "value",
    )
    assert to_multiset(joined_df) == to_multiset(
        (*event, get_value_as_of(*event)) for event in set(events) if None not in event
    )


def test_dense_grid_contains_each_combination_once(spark):
    labels = [None, *"abcdefghijklmnop"]
    numbers = range(30)
    grid_df = joins.build_dense_grid(
        make_df(spark, "label string", zip(labels)),
        make_df(spark, "number int", zip(numbers)),
    )
    assert to_multiset(grid_df) == to_multiset(product(labels, numbers))
