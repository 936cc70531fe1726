import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm.arrays import Words, rebatch_by_group


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aZé \n\x0b\x1c")), st.integers(0, 2))
def test_words_match_lowercase_whitespace_split(texts, offset):
    words = Words.of(pa.array(texts, pa.string())[offset:])
    tokens = [
        words.values[start:end].to_pylist()
        for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert tokens == [(text or "").encode().lower().split() for text in texts[offset:]]


@settings(deadline=None)
@given(st.lists(st.integers(0, 5)).map(sorted), st.integers(1, 4))
def test_rebatch_keeps_each_group_in_one_batch(keys, batch_size):
    batches = pa.table({"key": np.array(keys, np.int64)}).to_batches(batch_size)
    keys_per_batch = [
        batch["key"].to_pylist() for batch in rebatch_by_group(batches, "key")
    ]
    assert sum(keys_per_batch, []) == keys and all(keys_per_batch)
    assert sum(len(set(batch_keys)) for batch_keys in keys_per_batch) == len(set(keys))
