import random

from pyspark.sql.functions import array, col, explode, lit

from tallyhouse.operators.pooling import sum_distinct_items
from tests.support import to_multiset, make_df


def test_sums_distinct_items_across_group_members(spark):
    choice = random.Random(2).choice
    members = [
        (choice([None, *range(40)]), choice([None, *range(15)])) for _ in range(100)
    ]
    items = [
        (choice([None, *range(10)]), choice([None, *range(12)]), choice([1, 5]))
        for _ in range(120)
    ]

    def get_expected_total(team):
        team_members = {
            member for member_team, member in members if member_team == team
        }
        distinct_items = {
            item[1:] for item in items if item[0] in team_members and None not in item
        }
        return sum(weight for _, weight in distinct_items)

    totals_df = sum_distinct_items(
        make_df(spark, "team int, member int", members),
        make_df(spark, "member int, item int, weight int", items),
        group=["team"],
        member=["member"],
        measures=["weight"],
    )
    assert to_multiset(totals_df) == to_multiset(
        (team, get_expected_total(team)) for team in {team for team, _ in members}
    )


def test_large_member_in_many_groups_avoids_join_fanout(spark):
    """Joining these groups to the large member's items would produce ten billion rows."""
    size = 100_000
    teams_df = spark.range(1, size + 1)
    members_df = teams_df.select("id", explode(array(lit(0), "id")).alias("member"))
    large_member_items_df = teams_df.select(
        lit(0).alias("member"), col("id").alias("item")
    )
    small_member_items_df = teams_df.select("id", explode(array("id", -col("id"))))
    items_df = large_member_items_df.union(small_member_items_df).withColumn(
        "items", lit(1)
    )
    totals_df = sum_distinct_items(members_df, items_df, ["id"], ["member"], ["items"])
    assert to_multiset(totals_df.groupBy("items").count()) == to_multiset(
        [(size + 1, size)]
    )


def test_two_large_members_sharing_many_groups_are_aggregated_once(spark):
    """Joining these groups to the smaller member's items would produce five billion rows."""
    members_df = spark.range(50_000).select("id", explode(lit([0, 1])).alias("member"))
    first_member_items_df = spark.range(120_000).select(
        lit(0).alias("member"), col("id").alias("item")
    )
    second_member_items_df = spark.range(70_000, 170_000).select(lit(1), "id")
    items_df = first_member_items_df.union(second_member_items_df).withColumn(
        "items", lit(1)
    )
    totals_df = sum_distinct_items(members_df, items_df, ["id"], ["member"], ["items"])
    assert to_multiset(totals_df.groupBy("items").count()) == to_multiset(
        [(170_000, 50_000)]
    )
