"""PII detection by bootstrapping from seed entities, using only DataFrame functions.

Seeds are addresses and numbers that a rule can validate. Their surrounding words form lexical
patterns. Patterns and identifier-like strings then score each other over their co-occurrence
graph, and strings matched by reliable patterns are also treated as PII.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_prepend,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    encode,
    explode,
    forall,
    greatest,
    left,
    length,
    lit,
    lower,
    md5,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    reverse,
    right,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    unhex,
    upper,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import materialize_and_clean_shuffle
from tallyhouse.operators.joins import lookup
from tallyhouse.sources.folders import LoopState


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.try_cast("double") <= 255)


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(split(reverse(_extract_digits(value)), ""), luhn_term)
    checksum = aggregate(terms, lit(0), lambda acc, term: acc + term)
    return when(
        length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


@dataclass(frozen=True)
class SeedRule:
    """Rule for one entity type: valid leftmost, non-overlapping matches of the regex ``shape``."""

    kind: str
    shape: str
    is_valid: Callable[[Column], Column]


# Possessive quantifiers and lookbehinds keep matching linear and avoid stack overflows on very
# long character runs.
SEED_RULES = (
    SeedRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
    ),
    SeedRule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _is_ip_address),
    SeedRule("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    SeedRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(10, 15),
    ),
)
DISCOVERED_KIND = "identifier"
KINDS = (*(rule.kind for rule in SEED_RULES), DISCOVERED_KIND)

# Candidate identifiers: grouped digits, or a single token containing a digit or an at sign.
_TOKEN_CHAR = r"[\p{L}\p{N}_@.%+-]"
_TOKEN_TAIL = rf"{_TOKEN_CHAR}*[\p{{L}}\p{{N}}]"
_CANDIDATE = (
    rf"(?<!{_TOKEN_CHAR})"
    rf"(?:[+(]?[0-9](?:[ ().-]{{0,2}}[0-9])++(?:{_TOKEN_TAIL})?|(?={_TOKEN_CHAR}*?[0-9@]){_TOKEN_TAIL})"
)
_MIN_CANDIDATE_LENGTH = 7

# Candidates that lower their patterns' confidence and are never reported: dates, year ranges,
# decimal and version numbers, and card-length numbers that fail the Luhn check.
_FALSE_POSITIVE_PATTERNS = (
    r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ].*)?",
    r"[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}",
    r"[12][0-9]{3}-[12][0-9]{3}",
    r"v?[0-9]++(?:\.[0-9]++)++",
    r"[0-9](?:[ -]?[0-9]){13,}+",
)
_CONTEXT_CHARS = 48
_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds and iteration limit for pattern bootstrapping.

    A pattern's confidence is the sum of its distinct instances' belief scores, divided by their
    count plus the smoothing term ``doubt``. A pattern is reliable if it reaches ``min_confidence``
    and has at least ``min_support`` scored instances. Seeds score 1; other instances take the
    confidence of their best reliable pattern. Each iteration uses the instances found so far to
    score more patterns, stopping after ``rounds`` iterations or when no score changes.
    """

    rounds: int = 3
    min_support: int = 3
    min_confidence: float = 0.7
    doubt: float = 1.0


def find_personal_data(
    docs: DataFrame,
    extra_seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Add a ``spans`` column with the ``kind``, ``start`` and ``end`` of the PII in ``text``.

    Offsets are in code points and end-exclusive. Spans are sorted by start, then by ``KINDS``
    order. Seeds of different kinds may overlap. A discovered identifier never overlaps another
    span and is reported wherever it occurs. ``extra_seeds`` may supply additional seed identifiers
    in a ``value`` column.

    Null or empty text has no spans. Every row is returned, including duplicates and rows with a
    null ``doc_id``, but duplicates do not affect scoring. An existing ``spans`` column is replaced.
    Empty input produces an empty result.
    """
    annotated = _with_spans(docs.drop("spans"), extra_seeds, bootstrap)
    return annotated.select("row.*", "spans")


def redact_personal_data(
    docs: DataFrame,
    extra_seeds: DataFrame | None = None,
    bootstrap: BootstrapConfig = BootstrapConfig(),
) -> DataFrame:
    """Replace each ``find_personal_data`` span in ``text`` with its kind, such as ``[EMAIL]``.

    All rows and all other columns are preserved, and null text stays null.
    """
    spans = col("spans")

    def slice_text(start: Column, end: Column) -> Column:
        # UTF-32 is fixed-width, so seeking to an offset does not scan the preceding text.
        code_points = substring(
            "wide", start * 4 + 1, greatest(end - start, lit(0)) * 4
        )
        return decode(concat(lit(BOM_UTF32_BE), code_points), "UTF-32")

    def build_redacted_segment(span: Column, index: Column) -> Column:
        preceding_text = slice_text(col("ends")[index], span["start"])
        return concat(preceding_text, lit("["), upper(span["kind"]), lit("]"))

    # Sorting starts and ends independently preserves the gaps, even when spans overlap.
    ends = array_prepend(sort_array(spans["end"]), 0)
    tail = slice_text(array_max("ends"), length("row.text"))
    redacted = concat(array_join(transform(spans, build_redacted_segment), ""), tail)
    has_spans = size(spans) > 0
    return (
        _with_spans(docs, extra_seeds, bootstrap)
        .withColumns(
            {"wide": when(has_spans, encode("row.text", "UTF-32")), "ends": ends}
        )
        .withColumn("text", when(has_spans, redacted).otherwise(col("row.text")))
        .select(col("row").withField("text", col("text")).alias("row"))
        .select("row.*")
    )


def _with_spans(
    docs: DataFrame, extra_seeds: DataFrame | None, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return each input row as a ``row`` struct alongside its ``spans``."""
    join_key = unhex(md5(concat(xxhash64("doc_id").cast("string"), lit(":"), "text")))
    keyed_docs = docs.select(join_key.alias("key"), "text", struct("*").alias("row"))
    mentions = materialize_and_clean_shuffle(_extract_mentions(keyed_docs))
    instance_scores = _score_instances(mentions, extra_seeds, bootstrap)

    is_candidate = col("kind") == KINDS.index(DISCOVERED_KIND)
    discovered = mentions.filter(is_candidate).join(
        instance_scores, "value", "left_semi"
    )
    sorted_spans = array_sort(collect_list(struct("start", "kind", "end")))
    labelled_spans = transform(
        sorted_spans,
        lambda span: struct(lit(list(KINDS))[span["kind"]], span.start, span.end),
    )
    pii_mentions = mentions.filter(~is_candidate).unionByName(discovered)
    doc_spans = materialize_and_clean_shuffle(
        pii_mentions.groupBy("key").agg(labelled_spans.cast(_SPANS_TYPE).alias("spans"))
    )
    spans = coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans")
    return keyed_docs.join(doc_spans, "key", "left").select("row", spans)


def _extract_mentions(keyed_docs: DataFrame) -> DataFrame:
    """Extract valid seeds and the candidates that do not overlap them, with offsets and context."""
    regexes = [*(rule.shape for rule in SEED_RULES), _CANDIDATE]
    splits = [
        struct(
            regexp_extract_all("text", lit(regex), 0).alias("values"),
            split("text", regex).alias("gaps"),
        )
        for regex in regexes
    ]
    gap_before = col("cut.gaps")[col("place")]
    gap_after = col("cut.gaps")[col("place") + 1]
    matches = (
        keyed_docs.filter(col("text").rlike("[0-9@]"))
        .select("key", posexplode(array(*splits)).alias("kind", "cut"))
        .select("*", posexplode("cut.values").alias("place", "value"))
        .select(
            "key",
            "kind",
            "place",
            "value",
            length(gap_before).alias("gap"),
            right(gap_before, lit(_CONTEXT_CHARS)).alias("before"),
            left(gap_after, lit(_CONTEXT_CHARS)).alias("after"),
        )
        .distinct()
    )

    value, kind = col("value"), col("kind")
    cumulative_window = Window.partitionBy("key", "kind").orderBy("place")
    is_valid = when(kind == len(SEED_RULES), length(value) >= _MIN_CANDIDATE_LENGTH)
    for rule_index, rule in enumerate(SEED_RULES):
        is_valid = is_valid.when(kind == rule_index, rule.is_valid(value))
    valid_matches = (
        matches.withColumn(
            "end", F.sum(col("gap") + length(value)).over(cumulative_window)
        )
        .withColumn("start", col("end") - length(value))
        .filter(is_valid)
    )

    # A seed overlaps a candidate if it starts before the candidate's end and ends after its start.
    is_seed = kind < len(SEED_RULES)
    overlap_window = Window.partitionBy("key").orderBy(
        when(is_seed, col("start")).otherwise(col("end") - 1)
    )
    max_seed_end = F.max(when(is_seed, col("end")).otherwise(0)).over(overlap_window)
    return (
        valid_matches.withColumn("is_clear", max_seed_end <= col("start"))
        .filter(is_seed | col("is_clear"))
        .select("key", "kind", "start", "end", "value", "before", "after")
    )


def _context_patterns(left_context: Column, right_context: Column) -> Column:
    """Build a mention's patterns: previous word, previous two words, and one word on each side."""
    left_words = regexp_extract_all(lower(left_context), lit(r"\S+"), 0)
    prev_word, second_prev_word = (
        try_element_at(left_words, lit(index)) for index in (-1, -2)
    )
    next_word = regexp_substr(lower(right_context), lit(r"\S+"))
    placeholder, space = lit(" _"), lit(" ")
    return array(
        concat(prev_word, placeholder),
        concat(second_prev_word, space, prev_word, placeholder),
        concat(prev_word, placeholder, space, next_word),
    )


def _score_instances(
    mentions: DataFrame, extra_seeds: DataFrame | None, bootstrap: BootstrapConfig
) -> DataFrame:
    """Return the ``belief`` score of each ``value`` that is a seed or matches a reliable pattern."""
    pattern = explode(_context_patterns(col("before"), col("after"))).alias("pattern")
    edges = materialize_and_clean_shuffle(
        mentions.select("value", pattern).dropna().distinct()
    )
    eligible_edges = edges.filter(
        ~col("value").rlike(f"^(?:{'|'.join(_FALSE_POSITIVE_PATTERNS)})$")
    )
    seeds = mentions.filter(col("kind") < len(SEED_RULES)).select("value")
    if extra_seeds is not None:
        seeds = seeds.unionByName(extra_seeds.select("value"))
    seeds = seeds.withColumn("belief", lit(1.0))

    state = LoopState()
    instance_scores = state.advance(seeds.distinct())
    total = _sum_beliefs(instance_scores)
    for _ in range(bootstrap.rounds):
        confidence = F.round(F.sum("belief") / (count("*") + bootstrap.doubt), 9)
        reliable_patterns = (
            edges.join(instance_scores, "value", "left")
            .groupBy("pattern")
            .agg(confidence.alias("confidence"), count("belief").alias("support"))
            .filter(col("confidence") >= bootstrap.min_confidence)
            .filter(col("support") >= bootstrap.min_support)
        )
        matched_edges = lookup(eligible_edges, reliable_patterns, ["pattern"], "inner")
        all_scores = matched_edges.select(
            "value", col("confidence").alias("belief")
        ).unionByName(seeds)
        instance_scores = state.advance(
            all_scores.groupBy("value").agg(F.max("belief").alias("belief"))
        )
        prev_total = total
        total = _sum_beliefs(instance_scores)
        if total == prev_total:
            break
    return instance_scores


def _sum_beliefs(instance_scores: DataFrame) -> Decimal | None:
    """Sum the belief scores exactly. Scores never decrease, so an unchanged sum means convergence."""
    return instance_scores.agg(F.sum(col("belief").cast("decimal(28,9)"))).first()[0]
