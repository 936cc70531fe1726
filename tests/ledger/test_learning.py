from statistics import mean

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col

from tallyhouse.definitions import get_definition
from tallyhouse.functions.dates import previous_month
from tallyhouse.ledger import forecast, peer_groups, queries, suggestions
from tallyhouse.session import configured
from tallyhouse.sources.raw import read_raw
from tests.support import (
    assert_matches_sql,
    to_multiset,
    make_df,
    make_raw_df,
    connect_raw_database,
)

LINES_TABLE = "st_relatorio_receita_despesa"
EXAMPLES_SCHEMA = "descricao string, grupo int, linhas bigint"


def test_forecast_beats_previous_month_baseline(spark, data_root):
    forecasts_df = queries.expense_forecast(spark, str(data_root / "sf0.1"))
    scored = forecasts_df.where("anterior > 0 AND realizado > 0").collect()

    def mean_symmetric_error(column):
        pairs = [(float(row[column]), float(row.realizado)) for row in scored]
        return mean(
            abs(predicted - actual) / (predicted + actual)
            for predicted, actual in pairs
        )

    assert len(scored) >= 1000
    assert mean_symmetric_error("previsto") < 0.85 * mean_symmetric_error("anterior")
    metrics = forecast.compute_forecast_errors(forecasts_df).first()
    assert tuple(metrics) == pytest.approx(
        (
            len(scored),
            mean_symmetric_error("previsto"),
            mean_symmetric_error("anterior"),
        )
    )


def test_forecast_is_independent_of_future_data_and_row_order(spark, battered_dir):
    month = previous_month(queries.PREVIOUS_RUN)
    lines_df = read_raw(spark, battered_dir, LINES_TABLE)
    history_df = lines_df.where(col("data") < str(month)).repartition(5)
    full_forecast_df, history_forecast_df = (
        forecast.forecast_expenses(df, month) for df in (lines_df, history_df)
    )
    assert to_multiset(full_forecast_df.drop("realizado")) == to_multiset(
        history_forecast_df.drop("realizado")
    )
    assert all(0 <= row.previsto < float("inf") for row in full_forecast_df.collect())
    assert_matches_sql(
        full_forecast_df.drop("previsto"),
        get_definition("forecast_series"),
        battered_dir,
    )


def test_suggestions_meet_accuracy_threshold_on_held_out_lines(spark, data_dir):
    predictions_df = queries.expense_account_suggestion(spark, data_dir)
    assert_matches_sql(
        predictions_df.drop("sugerido"),
        get_definition("held_out_descriptions"),
        data_dir,
    )
    rows = predictions_df.collect()
    total = sum(row.linhas for row in rows)
    correct = sum(row.linhas for row in rows if row.sugerido == row.grupo)
    assert total >= 1000 and correct / total >= 0.85
    assert tuple(suggestions.compute_accuracy(predictions_df).first()) == pytest.approx(
        (total, correct / total)
    )


def test_suggestions_ignore_case_and_fall_back_to_majority_class(spark):
    examples = [
        ("Água e esgoto", 2, 5),
        ("Salários", 1, 9),
        ("Straße", 3, 2),
        ("", 1, 1),
    ]
    expected = {
        "  ÁGUA ": 2,
        "água - Nova Loja": 2,
        "STRASSE": 3,
        "never seen": 1,
        "": 1,
        "?!": 1,
    }
    model = suggestions.fit(make_df(spark, EXAMPLES_SCHEMA, examples))
    descriptions_df = make_df(spark, "descricao string", zip(expected))
    assert to_multiset(
        suggestions.predict_expense_groups(model, descriptions_df)
    ) == to_multiset(expected.items())


def test_peer_groups_are_compact_numbered_in_order_and_deterministic(spark, data_dir):
    entries = (
        connect_raw_database(data_dir)
        .sql(get_definition("ledger_entries"))
        .filter("amount > 0")
        .df()
    )
    totals = entries.astype({"amount": float}).pivot_table(
        "amount", "id_condominio", "grupo", aggfunc="sum", fill_value=0
    )
    profiles = totals.div(totals.sum(axis=1), axis=0)

    result_df = queries.property_spend_clusters(spark, data_dir)
    groups = result_df.toPandas().set_index("id_condominio").sort_index()
    distances = np.linalg.norm(
        profiles - profiles.groupby(groups.perfil).transform("mean"), axis=1
    )
    assert list(groups.perfil.unique()) == [1, 2, 3, 4]
    assert list(groups.distancia) == pytest.approx(list(distances))
    assert (distances**2).sum() <= 0.6 * ((profiles - profiles.mean()) ** 2).sum().sum()
    assert to_multiset(queries.property_spend_clusters(spark, data_dir)) == to_multiset(
        result_df
    )


def test_identical_profiles_share_group_with_fewer_than_four_profiles(spark):
    spending = [(5, "2.1", "10"), (3, "2.9", "7"), (8, "2.01", "99"), (8, "2.9", "-1")]
    columns = ("id_condominio", "conta", "valor")
    lines_df = make_raw_df(
        spark,
        LINES_TABLE,
        [dict(zip(columns, row), data="2023-01-01") for row in spending],
    )
    groups_df = peer_groups.assign_peer_groups(
        peer_groups.build_spending_profiles(lines_df)
    )
    assert to_multiset(groups_df) == to_multiset(
        [(3, 7, 1, 0.0), (5, 10, 2, 0.0), (8, 99, 2, 0.0)]
    )


def test_peer_groups_are_independent_of_parallelism(spark, monkeypatch):
    shares = np.random.default_rng(0).dirichlet(np.ones(8), 300).tolist()
    schema = "id_condominio bigint, despesa int, shares array<double>"
    profiles_df = make_df(
        spark, schema, [(n, 1, vector) for n, vector in enumerate(shares)]
    )
    results = []
    for cores in (4, 7):
        monkeypatch.setattr(SparkContext, "defaultParallelism", cores)
        with configured(spark, {"spark.sql.shuffle.partitions": str(cores)}):
            results.append(
                to_multiset(
                    peer_groups.assign_peer_groups(profiles_df.repartition(cores))
                )
            )
    assert results[0] == results[1]
