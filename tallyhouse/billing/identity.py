"""Entity resolution: group payroll companies that belong to the same client."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyhouse.billing.memberships import TAX_ID_TAG
from tallyhouse.functions.conversions import matches
from tallyhouse.functions.text import strip_chars, text_after
from tallyhouse.operators.graphs import connected_components
from tallyhouse.operators.joins import lookup


def get_company_tax_ids(
    companies: DataFrame, memberships: DataFrame, clients: DataFrame
) -> DataFrame:
    """Extract known companies' 14-digit tax ids from contract notes and the client register."""
    note_tax_id = text_after(col("observacaosegmento"), TAX_ID_TAG)
    membership_tax_ids = memberships.select("codigoempresa", note_tax_id)
    return (
        membership_tax_ids.union(clients.select("codigofolha", "cnpj"))
        .toDF("codigoempresa", "tax_id")
        .withColumn("tax_id", strip_chars(col("tax_id"), " ./-"))
        .filter(matches(col("tax_id"), "[0-9]{14}"))
        .distinct()
        .join(companies.select("codigoempresa"), "codigoempresa")
    )


def build_identity_groups(
    companies: DataFrame, memberships: DataFrame, clients: DataFrame
) -> DataFrame:
    """Group companies connected by shared tax ids, returning each company's group and its size.

    ``grupo`` is the smallest company code in the connected component. Companies that share a tax
    id are linked to the smallest code among them rather than pairwise, so a widely used
    placeholder id adds at most one edge per row.
    """
    tax_ids = get_company_tax_ids(companies, memberships, clients)
    min_company_codes = tax_ids.groupBy("tax_id").agg(
        F.min("codigoempresa").alias("first_holder")
    )
    edges = lookup(tax_ids, min_company_codes, ["tax_id"], "inner").select(
        "codigoempresa", "first_holder"
    )
    non_root_nodes = connected_components(edges).toDF("codigoempresa", "grupo")
    group_sizes = non_root_nodes.groupBy("grupo").agg((count("*") + 1).alias("tamanho"))
    company_groups = companies.join(non_root_nodes, "codigoempresa", "left").select(
        "codigoempresa", coalesce("grupo", "codigoempresa").alias("grupo")
    )
    size = coalesce("tamanho", lit(1)).alias("tamanho")
    return lookup(company_groups, group_sizes, ["grupo"]).select(
        "codigoempresa", "grupo", size
    )
