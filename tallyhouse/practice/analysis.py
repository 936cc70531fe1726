"""Reports on client master data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct

from tallyhouse.operators.aggregates import most_frequent, union_all
from tallyhouse.operators.joins import build_dense_grid, lookup
from tallyhouse.practice.views import CLIENTS, OWNERS, SERVICES, TRAITS


def find_conflicting_descriptions(views: Mapping[str, DataFrame]) -> DataFrame:
    """List the conflicting descriptions per ID, flagging the most frequent as ``preferida``."""

    def select_descriptions(
        dimension: str, view_name: str, id_col: str, description_col: str
    ) -> DataFrame:
        return (
            views[view_name]
            .select(lit(dimension), id_col, description_col)
            .toDF("dimensao", "id", "descricao")
        )

    descriptions = union_all(
        [
            select_descriptions("regime", CLIENTS, "idregime", "regimedescricao"),
            select_descriptions(
                "caracteristica", TRAITS, "idcaracteristica", "caracteristica"
            ),
            select_descriptions("servico", SERVICES, "idservico", "servico"),
        ]
    )
    description_counts = (
        descriptions.filter(col("id").isNotNull())
        .groupBy("dimensao", "id", "descricao")
        .agg(count("*").alias("linhas"))
    )
    conflicting_ids = (
        description_counts.groupBy("dimensao", "id")
        .agg(
            count("*").alias("variants"),
            most_frequent("descricao", "linhas").alias("usual"),
        )
        .filter(col("variants") > 1)
    )
    is_preferred = col("descricao").eqNullSafe(col("usual")).alias("preferida")
    conflicts = lookup(description_counts, conflicting_ids, ["dimensao", "id"], "inner")
    return conflicts.select(*description_counts.columns, is_preferred)


def build_client_overview(
    views: Mapping[str, DataFrame], headcounts: DataFrame
) -> DataFrame:
    """Return one row per client with counts of traits, active services, departments and employees.

    ``headcounts`` holds the employee count (``empregados``) for each payroll ``codigoempresa``.
    """

    def select_client_values(kind: str, view: DataFrame, value_col: str) -> DataFrame:
        value = col(value_col).cast("string")
        return view.select("idempresa", lit(kind), value).toDF(
            "id_empresa", "kind", "value"
        )

    measure_sources = {
        "caracteristicas": (views[TRAITS], "idcaracteristica"),
        "servicos_ativos": (views[SERVICES].filter("ativo"), "idservico"),
        "departamentos": (views[OWNERS], "departamento"),
    }
    counts = (
        union_all(
            select_client_values(kind, *source)
            for kind, source in measure_sources.items()
        )
        .dropna()
        .distinct()
        .groupBy("id_empresa")
        .agg(*(count_if(col("kind") == kind).alias(kind) for kind in measure_sources))
    )
    clients = (
        views[CLIENTS]
        .groupBy(col("idempresa").alias("id_empresa"))
        .agg(
            bool_or(col("statusativa").eqNullSafe(True)).alias("ativa"),
            F.min("codigofolha").alias("codigo_folha"),
        )
    )
    employee_counts = headcounts.select(
        col("codigoempresa").alias("codigo_folha"), "empregados"
    )
    measures = [*measure_sources, "empregados"]
    return (
        lookup(
            clients.join(counts, "id_empresa", "left"),
            employee_counts,
            ["codigo_folha"],
        )
        .fillna(0, measures)
        .select(*clients.columns, *measures)
    )


def compute_service_uptake(views: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the share of active clients in each tax regime that subscribe to each service."""
    # Wrap the regime in a struct to make the join key null-safe.
    active_clients = (
        views[CLIENTS]
        .filter("statusativa")
        .select("idempresa", struct("idregime").alias("regime"))
        .distinct()
    )
    services = views[SERVICES].filter(col("idservico").isNotNull())
    subscriptions = services.filter("ativo").select("idempresa", "idservico").distinct()
    subscriber_counts = (
        active_clients.join(subscriptions, "idempresa")
        .groupBy("regime", "idservico")
        .agg(count("*").alias("contratantes"))
    )
    clients_per_regime = active_clients.groupBy("regime").agg(
        count("*").alias("clientes")
    )
    return (
        build_dense_grid(clients_per_regime, services.select("idservico").distinct())
        .join(subscriber_counts, ["regime", "idservico"], "left")
        .fillna(0, ["contratantes"])
        .select(
            col("regime.idregime").alias("id_regime"),
            col("idservico").alias("id_servico"),
            "clientes",
            "contratantes",
            (col("contratantes") / col("clientes")).alias("adesao"),
        )
    )
