import zlib
from collections import Counter
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from tallyhouse.llm import language
from tallyhouse.llm.language import fit_languages, identify_languages, remove_rejected
from tallyhouse.llm.queries import document_languages
from tests.llm.corpus import (
    DOCS_SCHEMA,
    collect_by_id,
    make_docs_df,
    random_text,
    table,
)
from tests.support import to_multiset, make_df

LABELLED_SCHEMA = "text string, lang string"


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on two synthetic languages, the first of which uses two scripts."""
    alphabets = [("abcde", "one"), ("абвгд", "one"), ("mnopq", "two")]
    rows = [
        (random_text(n, 5 + 4 * n, alphabet), lang)
        for n in range(30)
        for alphabet, lang in alphabets
    ]
    edge_cases = [(None, "three"), ("123", "four"), ("xyz", None), rows[0]]
    return fit_languages(
        make_df(spark, LABELLED_SCHEMA, rows + edge_cases), examples_per_language=40
    )


def test_predicts_language_of_held_out_documents(spark, data_dir):
    result = collect_by_id(document_languages(spark, data_dir))
    docs = table(data_dir, "documents")
    held_out = [doc for doc in docs if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2]
    assert {doc_id for doc_id in result if result[doc_id].held_out} == {
        doc["doc_id"] for doc in held_out
    }
    assert sum(
        result[d["doc_id"]].lang_pred == d["lang"] for d in held_out
    ) >= 0.98 * len(held_out)
    assert all(0 <= row.score <= 1 for row in result.values())
    assert sum(row.rejected for row in result.values()) <= 0.01 * len(docs)


def test_each_script_of_a_language_has_a_centroid(spark, model):
    texts = [
        random_text(99, 100, "ABCDE"),
        random_text(99, 100, "абвгд"),
        random_text(99, 100, "mnopq"),
    ]
    result = collect_by_id(identify_languages(make_docs_df(spark, texts), model))
    assert set(model.languages) == {"one", "two"}
    assert [result[n].lang_pred for n in range(3)] == ["one", "one", "two"]
    assert all(row.score > 0.9 and not row.rejected for row in result.values())


def test_rejects_unknown_language_but_accepts_short_text(spark, model):
    result = collect_by_id(
        identify_languages(
            make_docs_df(spark, [random_text(1, 80, "uvwxyza"), "abc dea"]), model
        )
    )
    assert (result[0].lang_pred, result[0].rejected) == ("one", True)
    assert (result[1].lang_pred, result[1].rejected) == ("one", False)


def test_long_texts_are_not_truncated(spark, model):
    text = random_text(1, 300, "abcde") + " " + random_text(2, 500_000, "mnopq")
    assert (
        identify_languages(make_docs_df(spark, [text]), model).first().lang_pred
        == "two"
    )


def test_texts_without_letters_are_undetermined(spark, model):
    result = identify_languages(make_docs_df(spark, [None, "", "12 ½ _ ²!"]), model)
    assert to_multiset(result.drop("doc_id", "text")) == to_multiset(
        3 * [("und", 0.0, True)]
    )


def test_filtering_preserves_duplicates_and_conflicting_columns(spark, model):
    rows = [*2 * [(1, "abc dea", "s", 1)], (None, "mno qp", None, 2), (2, None, "s", 3)]
    docs = make_df(spark, f"{DOCS_SCHEMA}, score string, row int", rows)
    assert to_multiset(remove_rejected(docs, model)) == to_multiset(rows[:3])
    assert dict(identify_languages(docs, model).dtypes)["score"] == "double"


def test_breaks_ties_by_language_name(spark):
    tied_model = fit_languages(
        make_df(spark, LABELLED_SCHEMA, [("same words", "b"), ("same words", "a")])
    )
    assert (
        identify_languages(make_docs_df(spark, ["same"]), tied_model).first().lang_pred
        == "a"
    )


def test_empty_model_does_not_reject_text_with_letters(spark):
    empty_model = fit_languages(make_df(spark, LABELLED_SCHEMA, []))
    assert identify_languages(make_docs_df(spark, ["abc"]), empty_model).first()[
        2:
    ] == ("und", 0.0, False)
    assert identify_languages(make_docs_df(spark, []), empty_model).isEmpty()


@pytest.mark.parametrize(
    "text, folded",
    [
        ("a", " a "),
        ("  Aa,\t\n aa 1!", " aa aa "),
        ("İÉ e\u0301 語\0x", " ié e\u0301 語 x "),
        ("12 ½", ""),
        ("", ""),
        (None, ""),
    ],
)
def test_ngram_counts_match_reference(text, folded):
    def hash_to_bucket(ngram):
        hash_value = 0
        for character in ngram:
            hash_value = (hash_value + ord(character)) * 0x9E3779B1 % 2**32
        return hash_value * language.DIMENSIONS // 2**32

    ngrams = [
        folded[start : start + n]
        for n in (1, 2, 3)
        for start in range(len(folded) - n + 1)
    ]
    assert list(zip(*language._ngram_counts(text))) == sorted(
        Counter(map(hash_to_bucket, ngrams)).items()
    )


def test_predictions_are_independent_of_batching(model, monkeypatch):
    monkeypatch.setattr(language, "_COUNT_AHEAD_BYTES", 16)
    texts = [
        None,
        "abc dea",
        "",
        "abc dea",
        random_text(1, 200, "mnopq"),
        "12",
        "a",
        None,
    ]
    unbatched = [
        next(zip(*model.nearest(pa.array([text], pa.string())))) for text in texts
    ]
    assert list(zip(*model.nearest(pa.array(texts)))) == unbatched
    assert unbatched[0] == unbatched[2] == unbatched[5] == ("und", 0, 0)


def test_calibration_cosines_are_interpolated_once_per_language(model, monkeypatch):
    monkeypatch.setattr(np, "interp", Mock(wraps=np.interp))
    scores = model.closeness(*model.nearest(pa.array(50 * ["abc dea", "mno qp", None])))
    assert list(scores > 0) == 50 * [True, True, False]
    assert np.interp.call_count == 2


def test_no_document_is_scored_twice(spark, data_dir, monkeypatch):
    scored_count = spark.sparkContext.accumulator(0)
    original_annotate = language.annotate

    def annotate_and_count(df, batch_fn, fields, *input_cols):
        def counting_batch_fn(*columns):
            scored_count.add(len(columns[0]) if "text" in input_cols else 0)
            return batch_fn(*columns)

        return original_annotate(df, counting_batch_fn, fields, *input_cols)

    monkeypatch.setattr(language, "annotate", annotate_and_count)
    predictions = document_languages(spark, data_dir).collect()
    assert scored_count.value == len(predictions)


@pytest.mark.parametrize("fitted_to", ["doc_id % 3 > 0", "false"])
def test_calibration_at_inference_matches_calibration_at_fit(spark, fitted_to):
    alphabets = [("abcde", "one"), ("mnopq", "two"), ("uvwxyza", None)]
    rows = [
        (n, random_text(n, 1 + 9 * n, alphabet), lang)
        for n in range(20)
        for alphabet, lang in alphabets
    ]
    edge_cases = [
        (None, "abc", "one"),
        (1, None, "one"),
        (1, "", "two"),
        (2, "12", "three"),
        rows[3],
    ]
    docs = make_df(
        spark,
        f"doc_id long, {LABELLED_SCHEMA}, cosine int, score string",
        rows + edge_cases,
    )
    training_docs = docs.filter(fitted_to)
    expected = identify_languages(docs, fit_languages(training_docs), 0.98).drop("text")
    model = fit_languages(training_docs, calibrate=False)
    condition = expr(fitted_to)
    result = identify_languages(docs, model, 0.98, calibrate_on=condition)
    assert (result.dtypes, to_multiset(result)) == (
        expected.dtypes,
        to_multiset(expected),
    )
    assert identify_languages(docs.limit(0), model, calibrate_on=condition).isEmpty()
