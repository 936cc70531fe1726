"""Predict a ledger line's expense group from its description, using multinomial naive Bayes.

The model is a table of weights per word and group. Training is an aggregation and prediction is a
join, so the vocabulary, which grows with every supplier name, never has to fit on one machine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_min,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    lit,
    log,
    log1p,
    lower,
    map_from_entries,
    posexplode,
    regexp_extract_all,
    struct,
    transform,
    try_divide,
    upper,
    when,
    zeroifnull,
)

from tallyhouse.functions.conversions import matches, to_date
from tallyhouse.ledger.accounts import EXPENSE, account_levels
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.folders import materialize
from tallyhouse.sources.warehouse import TableSpec

# Decimal sums are order-independent, which keeps tie-breaking deterministic across runs.
_WEIGHT = "decimal(8,5)"
_SMOOTHING = 0.1

MODEL = TableSpec(
    "models/expense_group",
    f"palavra string, grupo int, peso {_WEIGHT}, peso_base {_WEIGHT}",
)


def get_labelled_lines(lines: DataFrame) -> DataFrame:
    """Return ``dia``, ``descricao`` and ``grupo`` for expense lines below account level two."""
    is_detail_account = matches(col("conta"), rf"{EXPENSE}(?:\.[0-9]{{1,4}}+){{2,}}+")
    return (
        lines.filter(is_detail_account)
        .withColumns({"dia": to_date(col("data")), "grupo": get(account_levels(2), 1)})
        .select("dia", "descricao", "grupo")
        .dropna(subset=["dia", "descricao"])
    )


def count_examples(labelled: DataFrame) -> DataFrame:
    """Count labelled lines per description and group, as ``linhas``."""
    return labelled.groupBy("descricao", "grupo").agg(count("*").alias("linhas"))


def fit(examples: DataFrame) -> DataFrame:
    """Train the model on aggregated example counts.

    The row with a null ``palavra`` holds a group's log prior in ``peso`` and the log likelihood of
    a word unseen in that group in ``peso_base``. Every other row holds a word's log likelihood in
    its group, relative to that baseline.
    """
    words_and_prior = array_append(_distinct_words(), lit(None).cast("string"))
    word_counts = materialize(
        examples.select(explode(words_and_prior).alias("palavra"), "grupo", "linhas")
        .groupBy("palavra", "grupo")
        .agg(F.sum("linhas").alias("uses"))
    )
    is_word = col("palavra").isNotNull()
    vocab_size = word_counts.select(count_distinct("palavra") + 1).scalar()
    group_totals = word_counts.groupBy("grupo").agg(
        F.sum(when(~is_word, col("uses"))).alias("lines"),
        F.sum(when(is_word, col("uses")).otherwise(0)).alias("words"),
    )
    priors = group_totals.select(
        "grupo",
        log("lines").cast(_WEIGHT).alias("peso"),
        (-log(col("words") / _SMOOTHING + vocab_size)).cast(_WEIGHT).alias("peso_base"),
    )
    word_weights = word_counts.filter(is_word).select(
        "palavra", "grupo", log1p(col("uses") / _SMOOTHING).cast(_WEIGHT).alias("peso")
    )
    return word_weights.unionByName(priors, allowMissingColumns=True)


def predict_expense_groups(model: DataFrame, lines: DataFrame) -> DataFrame:
    """Predict the most likely group, ``sugerido``, for each distinct ``descricao``.

    Out-of-vocabulary words are ignored, so text with no known words gets the most frequent group.
    """
    # Group numbers have at most four digits, which bounds the size of these lists.
    is_word = col("palavra").isNotNull()
    priors = model.filter(~is_word).select(
        collect_list(struct("grupo", "peso", "peso_base"))
    )
    weights = collect_list(struct("grupo", "peso"))
    vocabulary = model.filter(is_word).groupBy("palavra").agg(weights.alias("weights"))

    descriptions = lines.select("descricao").distinct()
    words = descriptions.select(
        "descricao", explode(_distinct_words()).alias("palavra")
    )
    weight_sums = (
        lookup(words, vocabulary, ["palavra"], "inner")
        .select("descricao", posexplode("weights").alias("place", "weight"))
        .groupBy("descricao", "weight.grupo")
        .agg(
            F.sum("weight.peso").alias("peso"),
            count_if(col("place") == 0).alias("known"),
        )
        .groupBy("descricao")
        .agg(map_from_entries(weights).alias("gains"), F.sum("known").alias("known"))
    )

    def sort_key(prior: Column) -> Column:
        weight_sum = zeroifnull(col("gains")[prior["grupo"]])
        score = prior["peso"] + weight_sum + zeroifnull("known") * prior["peso_base"]
        return struct(-score, prior["grupo"].alias("grupo"))

    best_group = array_min(transform("priors", sort_key))["grupo"]
    joined = descriptions.join(weight_sums, "descricao", "left").withColumn(
        "priors", priors.scalar()
    )
    return joined.select("descricao", best_group.alias("sugerido"))


def compute_accuracy(predictions: DataFrame) -> DataFrame:
    """Return one row with the line count and the fraction of lines classified correctly."""
    num_correct = F.sum(
        when(col("sugerido") == col("grupo"), col("linhas")).otherwise(0)
    )
    return predictions.agg(
        F.sum("linhas").alias("linhas"),
        try_divide(num_correct, F.sum("linhas")).alias("acuracia"),
    )


def _distinct_words() -> Column:
    """Tokenize ``descricao`` into distinct, case-normalised words."""
    words = regexp_extract_all(upper(lower("descricao")), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return array_distinct(words)
