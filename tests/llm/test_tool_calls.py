"""Tests for linking, ordering, validating and serialising tool calls. All turns are synthetic."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, parse_json

from shelfcast.llm import queries
from shelfcast.llm.json_schemas import conforms_to_schema
from shelfcast.llm.tool_calls import CALLS_TYPE, link_tool_calls, build_transcripts
from tests.llm.corpora import make_corpus
from tests.support import make_df, collect_tuples

TURNS_SCHEMA = (
    "conv_id long, turn long, role string, text string, "
    f"tool_calls {CALLS_TYPE}, tool_call_id string"
)
TOOLS = {
    "add": {
        "type": "object",
        "properties": {"a": {"type": "number"}},
        "required": ["a"],
    }
}


def make_tool_call(call_id, depends_on=None, name="add", arguments='{"a": 1}'):
    return {"id": call_id, "name": name, "arguments": arguments, "after": depends_on}


def make_assistant_turn(conv_id, turn, *calls):
    return conv_id, turn, "assistant", None, list(calls), None


def make_tool_turn(conv_id, turn, call_id, text="done"):
    return conv_id, turn, "tool", text, None, call_id


def format_transcripts(spark, rows, **limits):
    return build_transcripts(
        link_tool_calls(make_corpus(spark, rows, TURNS_SCHEMA), TOOLS), **limits
    )


def test_late_result_is_placed_after_its_call_and_json_is_canonical(spark):
    arguments = '{ "z": {"y": [1.50, null], "x": "\\u00e9"},\n "a": 2 }'
    rows = [
        (1, 0, "user", 'Say "hi"\n', None, None),
        make_assistant_turn(1, 1, make_tool_call("c", arguments=arguments)),
    ]
    rows += [
        (1, 2, "assistant", "Hi", None, None),
        make_tool_turn(1, 9, "c"),
        make_tool_turn(1, 9, "c"),
    ]
    transcripts_df = format_transcripts(spark, rows)
    (transcript,) = transcripts_df.collect()
    assert transcript[:-1] == (1, 0, 0, 4, 1, [], True)
    assert transcript.json == (
        '[{"content":"Say \\"hi\\"\\n","role":"user","type":"message"},'
        '{"arguments":{"a":2,"z":{"x":"é","y":[1.5,null]}},'
        '"id":"c","name":"add","type":"tool_call"},'
        '{"call_id":"c","content":"done","name":"add","type":"tool_result"},'
        '{"content":"Hi","role":"assistant","type":"message"}]'
    )
    plan = transcripts_df._jdf.queryExecution().executedPlan().toString()
    assert "HashJoin" in plan and "Python" not in plan and "EvalArrow" not in plan


def test_calls_are_ordered_after_their_dependencies(scattered):
    rng, rows = random.Random(0), []
    for conv_id in range(20):
        call_ids = [f"c{i}" for i in range(12)]
        calls = [
            make_tool_call(call_id, rng.sample(call_ids[:i], min(i, 2)))
            for i, call_id in enumerate(call_ids)
        ]
        rows += [
            make_assistant_turn(conv_id, turn, *rng.sample(calls[6 * turn :][:6], 6))
            for turn in (0, 1)
        ]
        rows += [
            make_tool_turn(conv_id, rng.randrange(-5, 900), call_id)
            for call_id in call_ids
        ]
    transcripts = format_transcripts(scattered, rows).collect()
    assert len(transcripts) == 20 and all(
        transcript.valid and transcript.n_items == 24 for transcript in transcripts
    )
    for transcript in transcripts:
        called_ids, completed_ids = set(), set()
        for item in json.loads(transcript.json):
            if item["type"] == "tool_call":
                assert completed_ids.issuperset(item.get("after", []))
                called_ids.add(item["id"])
            else:
                assert item["call_id"] in called_ids
                completed_ids.add(item["call_id"])


def test_reports_validation_errors_without_dropping_items(spark):
    cases = [
        (["unknown_tool"], [make_tool_call("c", name="other")], "c"),
        (["unknown_tool"], [make_tool_call("c", name=None)], "c"),
        (["malformed_arguments"], [make_tool_call("c", arguments='{"a": ')], "c"),
        (["invalid_arguments"], [make_tool_call("c", arguments='{"a": "1"}')], "c"),
        (["repeated_call_id"], [make_tool_call("c"), make_tool_call("c")], "c"),
        (["missing_result", "orphan_result"], [make_tool_call("c")], "d"),
        (["missing_result", "orphan_result"], [make_tool_call(None)], [None]),
        (["repeated_result"], [make_tool_call("c")], "cc"),
        (
            ["cyclic_dependency"],
            [make_tool_call("c", ["d"]), make_tool_call("d", ["c"])],
            "cd",
        ),
        (["unmet_dependency"], [make_tool_call("c", ["nobody", None])], "c"),
        (["malformed_arguments", "missing_result", "unknown_tool"], [None], ""),
    ]
    rows = [
        make_assistant_turn(99, 0, make_tool_call("c", ["d"])),
        make_assistant_turn(99, 1, make_tool_call("d")),
        make_tool_turn(99, 2, "c"),
        make_tool_turn(99, 2, "d"),
    ]
    expected = []
    for conv_id, (problems, calls, result_ids) in enumerate(cases):
        rows += [
            make_assistant_turn(conv_id, 0, *calls),
            *(make_tool_turn(conv_id, *args) for args in enumerate(result_ids)),
        ]
        expected.append((conv_id, problems, len(calls) + len(result_ids)))
    actual = collect_tuples(
        format_transcripts(spark, rows), "conv_id", "problems", "n_items"
    )
    assert actual == [*expected, (99, ["unmet_dependency"], 4)]


def test_splits_long_conversations_into_bounded_parts_and_handles_nulls(spark):
    rows = [(1, turn, "user", str(turn), [], None) for turn in range(25)]
    rows += [
        (1, None, None, text, None, None) for text in [None, "x" * 2_000_000, *"abcdef"]
    ]
    rows += [
        make_assistant_turn(None, 0, make_tool_call("c")),
        make_tool_turn(None, None, "c"),
    ]
    *parts, null_id_part = collect_tuples(
        format_transcripts(spark, rows, turns_per_part=10, max_items=6)
    )
    assert [part[3] for part in parts] == [6, 4, 6, 4, 5, 6, 2]
    contents = [item["content"] for part in parts for item in json.loads(part[-1])]
    assert contents[:25] == list(map(str, range(25))) and len(set(contents)) == 33
    assert null_id_part[:-1] == (None, 0, 0, 2, 1, [], True)
    assert format_transcripts(spark, []).collect() == []


def test_sorting_skewed_part_across_tasks_gives_same_result(scattered):
    rows = [(1, 7, "user", str(i % 300), None, None) for i in range(400)]
    rows += [
        make_assistant_turn(None, 0, make_tool_call("c")),
        *(make_tool_turn(None, turn, "c") for turn in range(300)),
    ]
    rows += [make_tool_turn(None, turn, "c", str(turn)) for turn in range(300)]
    rows += [(2, turn, "user", "calm", None, None) for turn in range(5)]
    items_df = link_tool_calls(make_corpus(scattered, rows, TURNS_SCHEMA), TOOLS)
    range_partitioned_rows = collect_tuples(
        build_transcripts(items_df, max_items=70, items_per_task=50)
    )
    assert range_partitioned_rows == collect_tuples(
        build_transcripts(items_df, max_items=70)
    )
    assert [row[3] for row in range_partitioned_rows] == [
        *[70] * 4,
        20,
        5,
        *[70] * 8,
        41,
    ]


def test_validates_skewed_and_null_call_ids(scattered):
    rows = [
        make_assistant_turn(
            1, turn, make_tool_call("c"), make_tool_call(None, ["c", "late"])
        )
        for turn in range(200)
    ]
    rows += [
        make_tool_turn(1, turn, call_id)
        for turn in range(200)
        for call_id in ("c", None)
    ]
    rows += [make_assistant_turn(1, 1000, make_tool_call("late", ["c"]))] * 100
    items_df = link_tool_calls(make_corpus(scattered, rows, TURNS_SCHEMA), TOOLS)
    assert Counter((item.type, *item.problems) for item in items_df.collect()) == {
        ("tool_call",): 1,
        ("tool_call", "repeated_call_id"): 199,
        ("tool_call", "missing_result"): 100,
        ("tool_call", "missing_result", "unmet_dependency"): 200,
        ("tool_result",): 1,
        ("tool_result", "repeated_result"): 199,
        ("tool_result", "orphan_result"): 200,
    }


def test_sample_conversations_round_trip(spark, small_dir):
    turns_df = queries.read_table(spark, small_dir, "conversations")
    transcripts = collect_tuples(
        build_transcripts(link_tool_calls(turns_df, {})), "conv_id", "json"
    )
    restored = [
        (conv_id, item["role"], item["content"])
        for conv_id, payload in transcripts
        for item in json.loads(payload)
    ]
    assert restored == [
        (conv_id, role, text) for conv_id, _, role, text in collect_tuples(turns_df)
    ]


@pytest.mark.parametrize(
    ("schema", "good", "bad"),
    [
        (
            {"type": "integer", "minimum": 1, "exclusiveMaximum": 3},
            ["1", "2.0"],
            ["0", "3", "1.5", '"1"'],
        ),
        ({"type": ["null", "boolean"]}, ["null", "true"], ["0", '"true"', "{}"]),
        ({"minLength": 2, "pattern": "^é"}, ['"éa"', "7"], ['"é"', '"aé"']),
        (
            {"enum": ["a", 1, {"x": 1, "y": 2}]},
            ['"a"', "1.0", '{"y":2,"x":1}'],
            ['"1"', "null"],
        ),
        (
            {"items": {"type": "string"}, "maxItems": 1},
            ["[]", '["a"]', "{}"],
            ["[null]", '["a","b"]'],
        ),
        (
            {"anyOf": [{"type": "array"}, {"type": "number", "maximum": 0}]},
            ["[]", "-1e3"],
            ["1"],
        ),
        (
            {
                "properties": {"a.b": {"required": ["c"], "type": "object"}},
                "additionalProperties": False,
            },
            ["{}", '{"a.b": {"c": null}}', "[]"],
            ['{"a.b": {}}', '{"a.b": null}', '{"other": 1}'],
        ),
    ],
)
def test_json_schema_validation(spark, schema, good, bad):
    values_df = make_df(spark, "text string", [(text,) for text in good + bad])
    actual = dict(
        values_df.select(
            "text", conforms_to_schema(parse_json("text"), schema)
        ).collect()
    )
    assert actual == {text: text in good for text in good + bad}


def test_unsupported_schema_keyword_raises(spark):
    with pytest.raises(ValueError, match="oneOf"):
        conforms_to_schema(col("value"), {"oneOf": []})
