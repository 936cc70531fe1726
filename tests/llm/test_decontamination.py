import hashlib
import random
import re
from collections import defaultdict

import pytest

from tallyhouse.llm.decontamination import find_contamination, remove_contaminated
from tallyhouse.llm.queries import benchmark_overlap
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_by_id,
    make_docs_df,
    random_text,
    table,
)
from tests.support import to_multiset, make_df

ITEMS_SCHEMA = "item_id long, text string"


def reference_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(items, window_size):
    """Return a function mapping a text to its word count, matched word count and matched item IDs."""
    ngram_index = defaultdict(set)
    for item_id, text in items:
        words = reference_words(text)
        for start in range(max(len(words) - window_size + 1, bool(words))):
            ngram_index[tuple(words[start : start + window_size])].add(str(item_id))
    lengths = set(map(len, ngram_index))

    def compute_overlap(text):
        words = reference_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if (ngram := tuple(words[start : start + length])) in ngram_index:
                    hit_positions |= set(range(start, start + length))
                    matched_ids |= ngram_index[ngram]
        return len(words), len(hit_positions), sorted(matched_ids)

    return compute_overlap


def test_benchmark_overlap_matches_brute_force(spark, data_dir):
    compute_overlap = brute_force(
        [item.values() for item in table(data_dir, "benchmark")], 10
    )
    result = collect_by_id(benchmark_overlap(spark, data_dir))
    for doc in table(data_dir, "documents"):
        n_words, n_hit, item_ids = compute_overlap(doc["text"])
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert result[doc["doc_id"]][1:] == (
            n_words,
            n_hit,
            len(item_ids),
            digest,
            n_hit > 0,
        )
    assert any(row.contaminated for row in result.values())


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 8000])
def test_matches_nested_and_short_items_with_one_or_more_automata(
    spark, automaton_bytes
):
    rng = random.Random(3)

    def make_text(n_words):
        separators = rng.choices([" ", ", ", "\n_"], k=n_words)
        return "".join(rng.choice("aAbcé1") + separator for separator in separators)

    items = [(n, make_text(rng.randint(2, 10))) for n in range(25)]
    texts = [make_text(rng.randrange(40)) for _ in range(200)]
    benchmark = make_df(spark, ITEMS_SCHEMA, items)
    docs = make_docs_df(spark, texts)
    result = collect_by_id(
        find_contamination(docs, benchmark, window=4, automaton_bytes=automaton_bytes)
    )
    assert [result[n][2:5] for n in range(200)] == list(
        map(brute_force(items, 4), texts)
    )


def test_question_and_answer_spans_use_original_text_offsets(spark):
    schema = "item_id string, question string, answer string"
    items = make_df(spark, schema, [("q", "who is né", "él")])
    text = random_text(1, 500_000, "bcé😀") + " «x» WHO...is  né? It is él."
    row = find_contamination(
        make_docs_df(spark, [text]), items, ["question", "answer"]
    ).first()
    assert [text[span.start : span.end] for span in row.spans] == ["WHO...is  né", "él"]


def test_handles_nulls_duplicates_and_empty_input(spark):
    items = make_df(
        spark, ITEMS_SCHEMA, [(1, "a b"), (1, "a b"), (None, "c"), (2, None), (3, "?!")]
    )
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (2, "c", "x"),
        (None, "b a", None),
        (3, None, "x"),
    ]
    docs = make_df(spark, f"{DOCS_SCHEMA}, spans string", rows)
    result = find_contamination(docs, items).selectExpr(
        "doc_id", "n_hit", "size(item_ids)"
    )
    assert to_multiset(result) == to_multiset(
        [(1, 2, 1), (1, 2, 1), (2, 1, 0), (None, 0, 0), (3, 0, 0)]
    )
    assert to_multiset(remove_contaminated(docs, items)) == to_multiset(rows[3:])
    assert to_multiset(
        remove_contaminated(docs, make_df(spark, ITEMS_SCHEMA, []))
    ) == to_multiset(rows)
    assert remove_contaminated(make_docs_df(spark, []), items).isEmpty()
