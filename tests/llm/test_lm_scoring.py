import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from tallyhouse.llm.lm_scoring import score_documents, train_model
from tallyhouse.llm.maxent import SLOTS, MaxEnt, Tokens
from tallyhouse.llm.queries import document_likelihoods
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_by_id,
    make_docs_df,
    random_text,
    table,
)
from tests.support import make_df


def reference_tokens(text):
    return [*(text or "").encode().lower().split(), "end"]


def fit_reference_base(training_texts):
    counts = Counter(
        token for text in training_texts for token in reference_tokens(text)
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)

    def score_text(text):
        token_counts = [counts[token] for token in reference_tokens(text)]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        return (
            len(token_counts),
            sum(count > 0 for count in token_counts),
            pytest.approx(score, rel=1e-9),
        )

    return score_text, counts.total()


def test_baseline_is_exact_and_model_outperforms_it_on_held_out_texts(spark, data_dir):
    result = collect_by_id(document_likelihoods(spark, data_dir))
    texts = {doc["doc_id"]: doc["text"] for doc in table(data_dir, "documents")}
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 5 == 1}
    score_text, train_tokens = fit_reference_base(
        texts[doc_id] for doc_id in texts.keys() - held_out
    )
    for doc_id, text in texts.items():
        row = result[doc_id]
        assert (row.n_tokens, row.n_known, row.base_score) == score_text(text)
        assert (row.held_out, row.train_tokens) == (doc_id in held_out, train_tokens)
    assert sum(
        result[doc_id].score > result[doc_id].base_score for doc_id in held_out
    ) > 0.9 * len(held_out)


def test_tokens_outside_the_lexicon_are_counted_exactly(spark):
    texts = [random_text(n, 80, "abC") for n in range(40)]
    model = train_model(
        make_docs_df(spark, texts[:30]), rounds=1, hash_bits=6, lexicon_size=20
    )
    assert 0 < len(model.lexicon.tokens) <= 20
    texts.append(random_text(50, 500_000, "abcd"))
    result = collect_by_id(score_documents(make_docs_df(spark, texts), model))
    score_text, _ = fit_reference_base(texts[:30])
    assert [result[n][1:4] for n in range(len(texts))] == list(map(score_text, texts))


def test_skip_gram_features_capture_dependencies_beyond_bigrams(spark):
    rng = random.Random(0)
    texts = [
        " ".join(rng.choices(["if so then", "either so or"], k=300)) for _ in range(60)
    ]
    model = train_model(make_docs_df(spark, texts), hash_bits=8)
    eval_texts = ["if so then either so or", "if so or either so then"]
    correct, swapped = sorted(
        score_documents(make_docs_df(spark, eval_texts), model).collect()
    )
    assert correct.base_score == pytest.approx(swapped.base_score)
    assert correct.score > swapped.score + 2


def test_model_is_independent_of_partitioning(spark):
    docs = make_docs_df(spark, [random_text(n, 400, "abc") for n in range(100)])
    model_a, model_b = (
        train_model(docs.repartition(n), rounds=1, hash_bits=6) for n in (1, 7)
    )
    assert model_a.maxent.weights.any()
    assert np.allclose(model_a.maxent.weights, model_b.maxent.weights, atol=1e-6)


def test_slot_probabilities_sum_to_one():
    rng = np.random.default_rng(0)
    model = MaxEnt.untrained(rng.random(SLOTS) + 0.5, hash_bits=5)
    model.weights[:] = rng.normal(size=model.weights.shape)
    slots = np.column_stack([np.full(SLOTS, 7), np.arange(SLOTS)]).ravel()
    tokens = Tokens(slots, slots.astype(np.uint32) + 1, np.arange(0, 2 * SLOTS + 1, 2))
    assert (10 ** model.log10_probabilities(tokens)[1::2]).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_handles_nulls_duplicates_and_conflicting_columns(spark):
    rows = [
        *2 * [(1, "a b", 0, 0)],
        (2, "a b", 0, 0),
        (None, "c", 0, 0),
        (3, None, 0, 0),
    ]
    docs = make_df(
        spark, f"{DOCS_SCHEMA}, score int, token int", rows + [(4, "", None, None)]
    )
    model = train_model(docs, rounds=1, hash_bits=4)
    result = collect_by_id(score_documents(docs, model))
    assert model.total == 13 and result.keys() == {1, 2, 3, 4}
    assert result[1][1:] == pytest.approx(result[2][1:])
    assert result[3][1:] == pytest.approx(result[4][1:]) and result[3].n_tokens == 1


def test_handles_empty_input(spark):
    model = train_model(make_docs_df(spark, []), rounds=1, hash_bits=4)
    (row,) = score_documents(make_docs_df(spark, ["a b"]), model).collect()
    assert row[1:4] == (3, 0, 0.0) and row.score < 0
    assert score_documents(make_docs_df(spark, []), model).isEmpty()
