"""Tests for the corpus pipeline. The email address used here is synthetic."""

import pytest

from corpus_pipeline import STAGES, run
from tallyhouse.sources.folders import materialize
from tests.llm.corpus import collect_by_id, random_text
from tests.support import make_df, list_materialized_steps

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans int, row int"
QUESTION = random_text(100, 12)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark = make_df(spark, "item_id long, text string", [(1, QUESTION)])
    benchmark.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    clean_rows = [(n, random_text(n, 150), "en", "web", 0, n, n) for n in range(20)]
    edge_cases = [
        (20, None),
        (21, ""),
        (22, random_text(1, 100, "αβγδ")),
        (23, random_text(3, 149)),
        (24, f"{random_text(24, 90)} {QUESTION}"),
        (25, f"{random_text(25, 90)} ab@cd.example"),
        (26, random_text(26, 50_000)),
        (None, random_text(27, 90)),
        clean_rows[0],
    ]
    docs = make_df(spark, DOCS_SCHEMA, clean_rows + edge_cases)
    dropped_ids = []
    for _, stage in STAGES[:-1]:
        output_df = materialize(stage(spark, docs, folder))
        assert output_df.dtypes == docs.dtypes
        dropped_ids.append(
            {row.doc_id for row in docs.collect()}
            - {row.doc_id for row in output_df.collect()}
        )
        docs = output_df
    assert dropped_ids == [{20, 21, 22}, {23, None}, {24}, set()]

    result = collect_by_id(docs)
    assert result[25].text == f"{random_text(25, 90)} [EMAIL]"
    assert all(
        result[row[0]] == (*row[:4], len(row[1]), *row[5:]) for row in clean_rows
    )
    pieces = STAGES[-1][1](spark, docs, folder).collect()
    assert {piece.doc_id for piece in pieces} == result.keys()


def test_handles_empty_input_and_cleans_up_intermediate_results(spark, folder):
    make_df(spark, DOCS_SCHEMA, []).write.parquet(f"{folder}/documents.parquet")
    steps_before = list_materialized_steps(spark)
    assert run(spark, folder).isEmpty()
    assert len(list_materialized_steps(spark) - steps_before) == 1
