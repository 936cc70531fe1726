"""Tests for PII detection and redaction. All addresses, numbers and names are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import DataFrameWriter

from tallyhouse.llm.pii import (
    KINDS,
    BootstrapConfig,
    find_personal_data,
    redact_personal_data,
)
from tallyhouse.llm.queries import personal_data_spans
from tests.llm.corpus import DOCS_SCHEMA, collect_by_id, make_docs_df, table
from tests.support import to_multiset, make_df

SEEDS_ONLY = BootstrapConfig(rounds=0)


def extract_digits(value):
    return [int(digit) for digit in value if digit.isdigit()]


def passes_luhn(value):
    reversed_digits = extract_digits(value)[::-1]
    return (
        sum(reversed_digits[::2])
        + sum(sum(divmod(2 * d, 10)) for d in reversed_digits[1::2])
    ) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda v: 14 <= len(extract_digits(v)) <= 19 and passes_luhn(v),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def reference_seed_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def collect_discovered_identifiers(df):
    return sorted(
        row.text[span.start : span.end]
        for row in df.collect()
        for span in row.spans
        if span.kind == "identifier"
    )


def test_seed_spans_match_reference_regexes(spark):
    entities = [
        "4111 1111 1111 1111",
        "10.0.0.255",
        "256.",
        "x@y.example",
        "+1 555 010 0199",
    ]
    parts = [*"a1.@+- (\né😀", *entities]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=14)) for _ in range(1500)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "0" * 24 + "1.2.3.4", "+30569309025904"]
    result = collect_by_id(
        find_personal_data(make_docs_df(spark, texts), bootstrap=SEEDS_ONLY)
    )
    for doc_id, text in enumerate(texts):
        assert [
            span for span in result[doc_id].spans if span.kind in REFERENCE_RULES
        ] == reference_seed_spans(text)


def test_personal_data_spans_matches_reference_regexes(spark, data_dir):
    result = collect_by_id(personal_data_spans(spark, data_dir))
    for doc in table(data_dir, "documents"):
        row, seeds = result[doc["doc_id"]], reference_seed_spans(doc["text"])
        serialized_spans = [":".join(map(str, span)) for span in seeds]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in seeds) for kind in REFERENCE_RULES
        )
        assert set(serialized_spans) <= set(row.spans.split(","))


CONTACTS = [
    *(f"please call +1 555 010 01{n:02} today" for n in range(30)),
    *(f"Please call 555-01{n:02} tonight" for n in range(8)),
    *(f"fax 555-01{n:02}" for n in range(8)),
    "fax AB-77001",
    "please call 2023-03-18 a holiday",
    *(f"part XK-{n:05} is in stock" for n in range(9)),
    "part +1 555 010 0100 is in stock",
]


@pytest.mark.parametrize("rounds, reaches_fax", [(1, False), (3, True)])
def test_bootstrapping_discovers_new_identifiers_iteratively(
    spark, rounds, reaches_fax
):
    result = find_personal_data(
        make_docs_df(spark, CONTACTS), bootstrap=BootstrapConfig(rounds)
    )
    local_numbers = sorted(2 * [f"555-01{n:02}" for n in range(8)])
    assert (
        collect_discovered_identifiers(result)
        == local_numbers + ["AB-77001"] * reaches_fax
    )


def test_known_values_are_seeds_and_duplicates_add_no_support(spark):
    texts = (
        [f"badge EMP-{n:04}" for n in range(7)]
        + 20 * ["mail a@b.example"]
        + ["mail Q-123456"]
    )
    known_values = make_df(spark, "value string", [(f"EMP-{n:04}",) for n in range(6)])
    result = find_personal_data(
        make_docs_df(spark, texts), known_values, BootstrapConfig(rounds=1)
    )
    assert collect_discovered_identifiers(result) == [f"EMP-{n:04}" for n in range(7)]


def test_redaction_preserves_all_rows_and_other_columns(spark):
    rows = [
        (1, "😀 a@b.example\ufeff and 10.0.0.1", "k", 1),
        (1, "😀 a@b.example\ufeff and 10.0.0.1", "k", 1),
        (None, "x1.2.3.4@b.example!", None, 2),
        (3, None, "k", 3),
        (4, "", "k", None),
    ]
    docs = make_df(spark, f"{DOCS_SCHEMA}, key string, spans int", rows)
    texts = [*2 * ["😀 [EMAIL]\ufeff and [IP]"], "[EMAIL][IP]!", None, ""]
    expected = [(row[0], text, *row[2:]) for row, text in zip(rows, texts)]
    assert to_multiset(redact_personal_data(docs, bootstrap=SEEDS_ONLY)) == to_multiset(
        expected
    )


def test_redaction_handles_long_character_runs_and_many_spans(spark):
    long_runs = ["1 " * 200_000 + "x", "a" * 400_000 + "@", "+1" + " " * 300_000]
    texts = [*long_runs, "é 10.0.0.1 " * 20_000]
    redacted = collect_by_id(
        redact_personal_data(make_docs_df(spark, texts), bootstrap=SEEDS_ONLY)
    )
    assert [redacted[n].text for n in range(4)] == [*long_runs, "é [IP] " * 20_000]


def test_handles_empty_input_and_avoids_python_udfs_and_cartesian_joins(
    spark, monkeypatch
):
    written_dfs = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer, df):
        written_dfs.append(df)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    redacted = redact_personal_data(make_docs_df(spark, []))
    assert redacted.isEmpty()
    for df in [*written_dfs, redacted]:
        plan = df._jdf.queryExecution().sparkPlan().toString()
        assert not re.search("Python|Pandas|InArrow|Cartesian", plan)
