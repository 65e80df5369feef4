"""Tool calls: linking, order, argument checks and canonical JSON."""

from __future__ import annotations

import json

from closingbell.llm.tool_calls import canonical, link_tool_calls, schema_errors

SCHEMA = {"type": "object", "required": ["q"], "additionalProperties": False,
          "properties": {"q": {"type": "string"}, "n": {"type": "integer", "enum": [1, 2]},
                         "tags": {"type": "array", "items": {"type": "string"}}}}


def test_schema_errors():
    assert schema_errors({"q": "a", "n": 2, "tags": ["b"]}, SCHEMA) == []
    assert schema_errors({"n": True, "tags": ["b", 3], "z": 0}, SCHEMA) == [
        "arguments.q: missing", "arguments.n: not of type integer", "arguments.tags[1]: not of type string",
        "arguments.z: unknown"]
    assert schema_errors({"q": {"$result": "c1"}, "n": 3}, SCHEMA) == ["arguments.n: not one of the allowed values"]


def test_linking(spark):
    use = lambda call: json.dumps({"q": {"$result": call}})
    # Made up for the test: chats whose calls use one another, repeat, lack results or are broken.
    calls = spark.createDataFrame([
        (1, "a", 1, "find", '{"n": 1, "q": "é"}', 0), (1, "a", 3, "find", '{"q": "later"}', 0),
        (1, "b", 2, "find", use("c"), 0), (1, "c", 4, "find", use("a"), 0), (1, "d", 5, "find", use("gone"), 0),
        (2, "a", 1, "find", use("b"), 0), (2, "b", 1, "find", use("a"), 0), (2, "c", 1, "find", "{broken", 0),
        (2, "d", 1, "other", None, 0), (None, "e", 1, "find", "{}", 0)],
        "conv_id long, call_id string, turn long, name string, arguments string, level int")
    results = spark.createDataFrame([(1, "a", 2, "yes"), (1, "a", 2, "yes"), (1, "a", 9, "no"), (1, "c", 5, None),
                                     (3, "x", 1, "lost")], "conv_id long, call_id string, turn long, content string")
    rows = link_tool_calls(calls, results, {"find": SCHEMA}).collect()
    left_over = {(r.conv_id, r.call_id, r.turn, r.status, r.n_rows) for r in rows if r.status in ("repeated", "unidentified")}
    assert left_over == {(1, "a", 3, "repeated", 1), (1, "a", 2, "repeated", 1), (1, "a", 9, "repeated", 1),
                         (None, "e", 1, "unidentified", 1)}
    assert sum(r.n_rows + (r.status == "linked") for r in rows) == calls.count() + results.count()
    got = {(r.conv_id, r.call_id): r for r in rows if r.status not in ("repeated", "unidentified")}
    assert {k: (r.level, r.status) for k, r in got.items()} == {
        (1, "a"): (0, "linked"), (1, "b"): (1, "no result"), (1, "c"): (0, "linked"), (1, "d"): (None, "no result"),
        (2, "a"): (None, "no result"), (2, "b"): (None, "no result"), (2, "c"): (0, "no result"),
        (2, "d"): (0, "no result"), (3, "x"): (None, "no call")}
    assert got[1, "a"].record == '{"arguments":{"n":1,"q":"é"},"id":"a","name":"find","result":"yes"}'
    assert got[2, "c"].errors == ["arguments: not JSON"] and got[2, "d"].errors == ["name: unknown tool"]
    assert all(canonical(json.loads(r.record)) == r.record for r in got.values())
    assert link_tool_calls(calls.where("false"), results.where("false"), {}).count() == 0


def test_schemas_with_choices():
    schema = {"properties": {"n": {"type": ["integer", "null"], "minimum": 1, "maximum": 3},
                             "q": {"anyOf": [{"type": "boolean"}, {"type": "string", "maxLength": 2}]}}}
    assert schema_errors({"n": None, "q": "ab"}, schema) == schema_errors({"n": 3, "q": True}, schema) == []
    assert schema_errors({"n": "1", "q": "abc"}, schema) == [
        "arguments.n: not of type integer or null", "arguments.q: fits none of the choices"]
    assert schema_errors({"n": 4}, schema) == ["arguments.n: out of range"]


def test_unreadable_arguments(spark):
    # Made up for the test: half a character, very deep nesting, a number that JSON lacks, a repeated broken call.
    broken = ['{"q": "\\ud800"}', "[" * 200_000, '{"n": NaN}', "{", "{"]
    calls = spark.createDataFrame([(1, f"c{min(i, 3)}", 1, "find", a) for i, a in enumerate(broken)],
                                  "conv_id long, call_id string, turn long, name string, arguments string")
    results = spark.createDataFrame([(1, "c0", None, "late")], "conv_id long, call_id string, turn long, content string")
    got = sorted(link_tool_calls(calls, results, {"find": SCHEMA}).collect(), key=lambda r: (r.call_id, r.status))
    assert [(r.call_id, r.status) for r in got] == [
        ("c0", "linked"), ("c1", "no result"), ("c2", "no result"), ("c3", "no result"), ("c3", "repeated")]
    assert [r.errors for r in got] == [["arguments: not JSON"], ["arguments: nested too deeply"], *[["arguments: not JSON"]] * 3]
    assert [json.loads(r.record)["arguments"] for r in got] == broken
