import pytest

from tallyhouse.session import run_concurrently
from tallyhouse.sources.folders import LoopState, interim_results, materialize
from tests.support import list_materialized_steps


def test_scope_cleans_up_only_its_own_intermediate_results(spark):
    outer_df = materialize(spark.range(3))
    loop_state = LoopState()
    initial_steps = list_materialized_steps(spark)
    with interim_results():
        (thread_df,) = run_concurrently(spark, lambda: materialize(outer_df))
        with interim_results():
            materialize(thread_df)
        assert len(list_materialized_steps(spark) - initial_steps) == 1
        result_df = loop_state.advance(thread_df.union(outer_df))
    assert len(list_materialized_steps(spark) - initial_steps) == 1
    assert (outer_df.count(), result_df.count()) == (3, 6)


def test_scope_cleans_up_intermediate_results_on_error(spark):
    initial_steps = list_materialized_steps(spark)
    with pytest.raises(KeyError), interim_results():
        materialize(spark.range(3))
        raise KeyError
    assert list_materialized_steps(spark) == initial_steps
