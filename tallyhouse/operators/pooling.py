"""Sum distinct items over groups with overlapping members."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    concat_ws,
    count,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tallyhouse.operators.joins import lookup
from tallyhouse.session import run_concurrently
from tallyhouse.sources.folders import materialize


def sum_distinct_items(
    members_df: DataFrame,
    items_df: DataFrame,
    group: Sequence[str],
    member: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Sum measures over the distinct items across all members of each group.

    ``members_df`` maps the ``group`` columns (compared null-safely) to the ``member`` columns.
    ``items_df`` has the ``member`` columns, and its other columns, including ``measures``, identify
    an item. Items containing a null and duplicate rows are ignored. An empty group totals 0.

    Joining members to items directly would fan out a large member's items to all of its groups.
    Instead, each group starts from the pre-aggregated totals of its largest member and adds only
    the other members' items that the largest lacks. This is computed once per distinct set of
    members with items (the ``team`` column), regardless of how many groups share that set.
    """
    groups_df, items_df = run_concurrently(
        members_df.sparkSession,
        lambda: materialize(
            members_df.select(struct(*group).alias("pool"), *member).distinct()
        ),
        lambda: materialize(items_df.dropna().distinct()),
    )
    largest_df = materialize(
        _find_largest_members(groups_df, items_df, member, measures)
    )
    extra_totals_df = (
        _find_items_not_in_largest_member(groups_df, largest_df, items_df, member)
        .groupBy("team")
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    total_exprs = [
        (zeroifnull(f"leader.{name}") + zeroifnull(name)).alias(name)
        for name in measures
    ]
    return lookup(largest_df, extra_totals_df, ["team"]).select("pool.*", *total_exprs)


def _find_largest_members(
    groups_df: DataFrame,
    items_df: DataFrame,
    member: Sequence[str],
    measures: Sequence[str],
) -> DataFrame:
    """Return each group's largest member and that member's totals as ``leader``.

    ``holders`` counts the group's members that have items, and ``team`` is an order-independent
    128-bit hash of those members.
    """
    member_totals_df = items_df.groupBy(*member).agg(
        count("*").alias("size"), *(F.sum(name).alias(name) for name in measures)
    )
    largest = F.max(struct("size", *member, *measures))
    hashes = (when(col("size") > 0, xxhash64(lit(salt), *member)) for salt in "ab")
    members_hash = concat_ws(":", *map(bit_xor, hashes))
    return (
        lookup(groups_df, member_totals_df, member)
        .groupBy("pool")
        .agg(
            largest.alias("leader"),
            count("size").alias("holders"),
            members_hash.alias("team"),
        )
    )


def _find_items_not_in_largest_member(
    groups_df: DataFrame,
    largest_df: DataFrame,
    items_df: DataFrame,
    member: Sequence[str],
) -> DataFrame:
    """Return the distinct items of each member set (``team``) that its largest member lacks."""
    item_cols = [name for name in items_df.columns if name not in member]
    largest_keys = [f"leader.{name}" for name in member]
    multi_member_df = largest_df.filter(col("holders") > 1)
    other_members_df = (
        groups_df.join(multi_member_df, "pool")
        .filter(struct(*member) != struct(*largest_keys))
        .select("team", "leader", *member)
        .distinct()
    )
    largest_member_items_df = items_df.join(
        multi_member_df.select(*largest_keys), list(member), "left_semi"
    )
    return (
        items_df.join(other_members_df, list(member))
        .select("team", *largest_keys, *item_cols)
        .join(largest_member_items_df, [*member, *item_cols], "left_anti")
        .select("team", *item_cols)
        .distinct()
    )
