"""Tests for chat layouts and the chat template. All turns are synthetic."""

import hashlib
import json
import random

import pytest

from tallyhouse.llm.chat_audit import digest_conversations
from tallyhouse.llm.chat_layouts import (
    TURNS_TYPE,
    Layout,
    Turn,
    normalise_turns,
    collect_turns,
)
from tallyhouse.llm.chat_template import (
    ChatTemplate,
    format_turns,
    parse_formatted_turns,
)
from tallyhouse.session import configured
from tests.llm.corpus import collect_by_id
from tests.support import to_multiset, make_df

RECORDS_SCHEMA = "id long, record string"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string, count int"
EXCHANGE = [("user", "Q"), ("assistant", "A")]


def convert_records(spark, records, *layouts):
    df = make_df(spark, RECORDS_SCHEMA, enumerate(map(json.dumps, records)))
    return sorted(normalise_turns(df, *layouts).collect(), key=lambda row: row.id)


def test_all_layouts_normalise_to_same_turns(spark):
    parts = [{"type": "text", "text": "A"}]
    records = {
        "messages": {
            "messages": [
                {"role": "user", "content": "Q"},
                {"role": "assistant", "content": parts},
            ]
        },
        "speakers": {
            "conversations": [
                {"from": "human", "value": "Q"},
                {"from": "gpt", "value": "A"},
            ]
        },
        "parts": {
            "contents": [
                {"role": "user", "parts": [{"text": "Q"}]},
                {"role": "model", "parts": parts},
            ]
        },
        "instruction": {"instruction": "Q", "input": None, "output": "A"},
        "prompt": {"prompt": "Q", "response": "A", "meta": {"stars": 5}},
    }
    rows = convert_records(spark, records.values())
    assert [(row.layout, row.turns) for row in rows] == [
        (name, EXCHANGE) for name in records
    ]


def test_optional_fields_add_turns(spark):
    history = [{"prompt": "Q", "response": "A"}]
    records = [
        {"system": "S", "instruction": "Add", "input": 12, "output": None},
        {"history": history, "prompt": "Q", "completion": "half \ud83d"},
    ]
    assert [row.turns for row in convert_records(spark, records)] == [
        [("system", "S"), ("user", "Add\n\n12"), ("assistant", "")],
        [*EXCHANGE, ("user", "Q"), ("assistant", "half ?")],
    ]


def test_fingerprint_depends_only_on_paths_and_selects_custom_layout(spark):
    same_path_records = [
        {"q": {"t": "Q"}, "a": ["A"]},
        {"a": ["B", "C"], "q": {"t": 1}},
    ]
    records = [*same_path_records, {"t": "Q", "a": ["A"]}]
    custom_layout = Layout(
        "own", ("q.t", "a[]"), (Turn("user", ("q.t",)), Turn("assistant", ("a[]",)))
    )
    first, second, third = convert_records(spark, records, [custom_layout])
    assert first.fingerprint == second.fingerprint != third.fingerprint
    assert (first.turns, second.layout, third.layout, third.turns) == (
        EXCHANGE,
        "own",
        None,
        None,
    )


def test_malformed_and_duplicate_records_are_preserved(spark):
    rows = [
        (1, None, 0),
        (1, None, 0),
        (None, "", 0),
        (2, "[1]", 0),
        (3, '{"prompt": ', 0),
    ]
    result_df = normalise_turns(make_df(spark, f"{RECORDS_SCHEMA}, turns int", rows))
    assert to_multiset(result_df) == to_multiset(
        (*row[:2], None, None, None) for row in rows
    )


def test_template_escapes_control_strings_and_round_trips(spark):
    template, rng = ChatTemplate(), random.Random(0)
    fragments = [
        *template.control_strings,
        *"\\\n<|>[$é😀",
        "<|im_",
        "end|>",
        "assistant",
    ]

    def make_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    def make_turn():
        return rng.choice(["assistant", make_text()]), make_text()

    chats = [[make_turn() for _ in range(n % 5)] for n in range(400)]
    chats += [[("assistant", "é</s>" * 300_000)], 20_000 * EXCHANGE]
    formatted_df = format_turns(
        make_df(spark, f"id long, turns {TURNS_TYPE}", enumerate(chats))
    )
    for chat_id, row in collect_by_id(
        parse_formatted_turns(formatted_df.drop("turns"))
    ).items():
        assert row.turns == chats[chat_id]
        assert row.loss_text == "".join(
            text for role, text in chats[chat_id] if role == "assistant"
        )
        counts = [row.formatted.count(control) for control in template.control_strings]
        assert counts == 3 * [len(chats[chat_id])] + len(template.reserved) * [0]


def test_null_turns_and_texts_are_treated_as_empty(spark):
    rows = [(1, None, 0), (2, [("assistant", None), (None, "x"), None], 0)]
    chats_df = make_df(spark, f"id long, turns {TURNS_TYPE}, formatted int", rows)
    result = collect_by_id(parse_formatted_turns(format_turns(chats_df)))
    assert (result[1].formatted, result[1].loss_spans, result[1].turns) == ("", [], [])
    assert result[2].turns == [("assistant", ""), ("", "x"), ("", "")]


def test_template_rejects_overlapping_markers():
    with pytest.raises(ValueError):
        ChatTemplate("###", "::", "$$")


def test_collect_turns_orders_deterministically(spark):
    rows = [
        (1, None, "z", "z"),
        (1, 2, "b", None),
        (1, 2, None, "a"),
        (1, 10, "c", "c"),
    ]
    rows += [rows[0], (None, 1, "n", "n")]
    chats_df = collect_turns(make_df(spark, TURNS_SCHEMA, rows))
    assert chats_df.collect() == [
        (1, None, [("", "a"), ("b", ""), ("c", "c"), *2 * [("z", "z")]])
    ]


@pytest.mark.parametrize("part_turns, n_parts", [(10_000, 2), (100, 32)])
def test_splitting_long_conversation_preserves_digest(spark, part_turns, n_parts):
    long_chat = [(["user", "assistant"][n % 2], f"é<s>{n}") for n in range(3001)]
    rows = [(1, index, *turn) for index, turn in zip([*range(3000), None], long_chat)]
    rows += [(2, 500 * index, *turn) for index, turn in enumerate(EXCHANGE)]
    parts_df = collect_turns(
        make_df(spark, TURNS_SCHEMA, rows).repartition(3), part_turns
    )
    assert parts_df.count() == n_parts
    digests = collect_by_id(digest_conversations(format_turns(parts_df)))
    for chat_id, turns in {1: long_chat, 2: EXCHANGE}.items():
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        hashes = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (transcript, loss_text)
        ]
        assert digests[chat_id][1:5] == (
            len(turns),
            hashes[0],
            len(loss_text),
            hashes[1],
        )


def test_part_size_is_bounded_when_all_rows_share_turn_number(spark):
    texts = sorted(f"{n:04}" if n % 3 else "again" for n in range(900))
    turns_df = make_df(
        spark, TURNS_SCHEMA, [(1, None, "user", text) for text in texts]
    ).repartition(3)
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        parts = sorted(collect_turns(turns_df, part_turns=50).collect())
    assert max(len(part.turns) for part in parts) == 50
    assert [turn.text for part in parts for turn in part.turns] == texts


def test_empty_input_returns_no_rows(spark):
    assert parse_formatted_turns(
        format_turns(normalise_turns(make_df(spark, RECORDS_SCHEMA, [])))
    ).isEmpty()
    assert digest_conversations(
        format_turns(collect_turns(make_df(spark, TURNS_SCHEMA, [])))
    ).isEmpty()
