"""Tests for chat layouts, template formatting and auditing. All conversations are synthetic."""

import json
import random
import re

import pytest

from stationflow.errors import DataQualityError
from stationflow.llm.chat_layouts import (
    Fields,
    Messages,
    to_json_record,
    normalize_turns,
    layout_catalogue,
)
from stationflow.llm.chat_template import (
    ChatTemplate,
    format_conversations,
    audit_formatted_conversations,
)
from stationflow.llm.queries import chat_report
from tests.llm.brute_force import sha256
from tests.llm.corpora import assert_rows_equal

RECORD_SCHEMA = "conv_id long, position long, record string"
TURN_SCHEMA = "conv_id long, position long, place int, role string, text string"


def expected_audit_row(conv_id, turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    return (
        conv_id,
        len(turns),
        sha256("".join(f"{role}\n{text}\n" for role, text in turns)),
        len(loss_text),
        sha256(loss_text),
    )


def test_all_layouts_normalize_to_same_turns(frame):
    records = [
        {
            "messages": [
                {"role": "user", "content": "Q\n\nI", "name": "x"},
                {"content": "A", "role": "assistant"},
            ]
        },
        {
            "id": 1,
            "conversations": [
                {"from": "human", "value": "Q\n\nI"},
                {"from": "gpt", "value": "A"},
            ],
        },
        {"instruction": "Q", "input": "I", "output": "A", "system": None},
        {"instruction": "Q\n\nI", "input": "", "output": "A", "meta": {"tags": ["t"]}},
        {"prompt": "Q\n\nI", "completion": "A"},
        {"prompt": "Q\n\nI", "response": "A"},
        {"question": "Q", "context": "I", "answer": "A"},
    ]
    rows = [(i, 0, json.dumps(record)) for i, record in enumerate(records)]
    expected = [
        (i, 0, *turn)
        for i in range(len(rows))
        for turn in [(0, "user", "Q\n\nI"), (1, "assistant", "A")]
    ]
    rows += [(None, None, '{"system": "S", "prompt": null, "completion": 7}')] * 2
    expected += [
        (None, None, 0, "system", "S"),
        (None, None, 1, "user", ""),
        (None, None, 2, "assistant", "7"),
    ] * 2
    assert_rows_equal(
        normalize_turns(
            frame(rows, RECORD_SCHEMA).selectExpr("*", "1 AS layout", "2 AS paths")
        ),
        expected,
    )


def test_fingerprints_depend_only_on_nested_paths_and_match_custom_layout(frame):
    texts = [
        '{"a": {"log": [{"who": "u", "says": "1"}]}, "z": "2"}',
        '{"z": null, "a": {"log": [{"says": 3}, {"who": 4}]}}',
        '{"a.log": [{"who": "u", "says": "1"}], "z": "2"}',
        "{broken",
        None,
    ]
    records_df = frame([(i, 0, text) for i, text in enumerate(texts)], RECORD_SCHEMA)
    layouts = {
        "own": [
            Messages("a.log", "who", "says", {"u": "user"}),
            Fields("assistant", "z"),
        ]
    }
    nested_paths = ["a.log[].says", "a.log[].who", "z"]
    dotted_paths = ['"a.log"[].says', '"a.log"[].who', "z"]
    catalogue_df = layout_catalogue(records_df, layouts).drop("fingerprint")
    assert_rows_equal(
        catalogue_df, [(nested_paths, 2, "own"), (dotted_paths, 1, None), ([], 2, None)]
    )
    turns_df = normalize_turns(
        records_df.filter("conv_id <> 1"), layouts, skip_unknown=True
    )
    assert_rows_equal(turns_df, [(0, 0, 0, "user", "1"), (0, 0, 1, "assistant", "2")])
    with pytest.raises(DataQualityError, match="no layout"):
        normalize_turns(records_df, layouts)


def test_template_delimits_turns_and_limits_loss_spans_to_assistant_text(frame):
    turns = [
        ("system", "é"),
        ("user", "</s>[INST]"),
        ("assistant", "a\\b"),
        ("tool", ""),
    ]
    (row,) = format_conversations(
        frame([(1, i, 0, *turn) for i, turn in enumerate(turns)], TURN_SCHEMA)
    ).collect()
    assert (
        row.formatted
        == r"<s><<SYS>>é<</SYS>>[INST]<\/s>[\INST][/INST][REPLY]a\\b</s>[ROLE]tool[TEXT][/ROLE]"
    )
    assert [row.formatted[start:end] for start, end in row.loss_spans] == [r"a\\b"]


@pytest.mark.parametrize("limits", [{}, {"part_positions": 7, "part_chars": 60}])
def test_text_and_roles_cannot_inject_turns_regardless_of_chunking(frame, limits):
    rng, template = random.Random(8), ChatTemplate()
    fragments = [
        *template.controls,
        *(
            control[bounds]
            for control in template.controls
            for bounds in (slice(2), slice(2, None))
        ),
    ]
    fragments += ["\\", "\\\\", "<", "[", "\n", "\r", "$1", "😀", "é", " ", "\x00"]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    roles = ["user", "assistant", "assistant", "system"]
    conversations = [
        [
            (rng.choice([*roles, generate_text()]), generate_text())
            for _ in range(length)
        ]
        for length in [500, *range(1, 40)]
    ]
    rows = [
        (i, position, 0, *turn)
        for i, turns in enumerate(conversations)
        for position, turn in enumerate(turns)
    ]
    parts_df = format_conversations(
        frame(rng.sample(rows, len(rows)), TURN_SCHEMA), **limits
    )
    assert_rows_equal(
        audit_formatted_conversations(parts_df).drop("formatted_chars"),
        [expected_audit_row(i, turns) for i, turns in enumerate(conversations)],
    )
    formatted_parts = [row.formatted for row in parts_df.collect()]
    assert (len(formatted_parts) == len(conversations)) == (not limits)
    assert sum(len(re.findall(r"\[INST]", part)) for part in formatted_parts) == sum(
        row[3] == "user" for row in rows
    )


def test_turn_order_is_deterministic_with_nulls_ties_and_duplicates(frame):
    long_text = "word \\ " * 100_000
    rows = [
        (1, None, "user", "last"),
        (1, 2, "user", "b"),
        (1, 2, "assistant", None),
        (1, 2, "user", "a"),
    ]
    rows += [(1, -3, None, "x"), (1, 2, "user", "a"), (None, 0, "assistant", long_text)]
    turns_df = frame(rows, "conv_id long, position long, role string, text string")
    report_df = chat_report(
        turns_df.withColumn("record", to_json_record("role", "text"))
    )
    expected_turns = [
        ("", "x"),
        ("assistant", ""),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]
    assert_rows_equal(
        report_df.drop("formatted_chars"),
        [
            expected_audit_row(1, expected_turns),
            expected_audit_row(None, [("assistant", long_text)]),
        ],
    )
    assert chat_report(frame([], RECORD_SCHEMA)).isEmpty()


@pytest.mark.parametrize("begin", ["<", "</s>", "[INST", "a\\b", "x[", "aa"])
def test_rejects_ambiguous_control_strings(begin):
    with pytest.raises(ValueError, match="control strings"):
        ChatTemplate(begin=begin)
