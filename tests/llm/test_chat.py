"""Chat lines of small conversations made up for the test."""

import json

import pytest

from dualsite.llm import chat

SCHEMA = [("add", "a", "integer", True), ("add", "b", "number", False), ("say", "x", "object", None)]
CALLS = [("c1", None, 1, 1, "add", '{"b": 2.50, "a": 1}', None), ("c2", "c1", 1, 1, "add", '{"a": 2}', None),
         ("c3", "c2", 1, 0, "say", '{"x": {"z": [1, null], "y": "é"}}', None), ("c4", "gone", 1, 2, "say", "{}", None),
         ("r1", "r2", 2, 1, "say", "{}", None), ("r2", "r1", 2, 1, "say", "{}", None), (None, None, 2, 1, "say", "{}", None),
         ("m1", None, 2, 2, "add", '{"b": 1}', None), ("m2", None, 2, 2, "add", '{"a": "1"}', None),
         ("m3", None, 2, 2, "add", '{"a": 1, "c": 1}', None), ("m4", None, 2, 2, "add", '{"a": 1, "a": 2}', None),
         ("m5", None, 2, 2, "add", None, None), ("m6", None, None, None, None, "{}", None),
         ("m7", None, 3, 1, "say", "{}", None), ("d", None, 3, 1, "say", "{}", None), ("d", None, 3, 1, "say", "{}", None)]
PROBLEMS = {"c1": None, "c2": None, "c3": None, "c4": "unknown parent", "r1": "circular", "r2": "circular",
            None: "no id", "m1": "missing argument", "m2": "wrong type", "m3": "unknown argument",
            "m4": "malformed arguments", "m5": "malformed arguments", "m6": "unknown tool", "m7": "no result",
            "d": "repeated id"}


@pytest.fixture
def tables(spark):
    def make(messages, calls, results, schemas):
        return (spark.createDataFrame(messages, "conv_id long, turn int, role string, text string, id int"),
                spark.createDataFrame(calls, "call_id string, parent_id string, conv_id long, turn int, name string, "
                                             "arguments string, depth string"),
                spark.createDataFrame(results, "call_id string, content string, name int"),
                spark.createDataFrame(schemas, "name string, parameter string, type string, required boolean"))
    return make


def test_lines_order_and_problems(tables):
    answers = [(c[0], f"answer {c[0]}", 1) for c in CALLS if c[0] != "m7"] + [("lone", None, 1), ("c1", "b", 1)]
    rows = chat.format_chats(*tables([(1, 1, "user", 'a "b"', 1), (None, None, None, None, 1)], CALLS, answers, SCHEMA)).collect()
    assert {r.call_id: r.problem for r in rows if r.kind == "call"} == PROBLEMS
    assert len(rows) == 2 + len(CALLS) + (len(CALLS) - 2) + 2
    line = {(r.call_id, r.kind): r.line for r in rows}
    assert line["c1", "call"] == '{"arguments":{"a":1,"b":2.5},"id":"c1","name":"add","role":"call"}'
    assert json.loads(line["m4", "call"])["arguments"] == '{"a": 1, "a": 2}'
    assert line["c1", "result"] == '{"content":"answer c1","id":"c1","role":"result"}'
    assert {r.line for r in rows if r.kind == "message"} == {
        '{"content":"a \\"b\\"","role":"user"}', '{"content":null,"role":null}'}
    assert {r.line for r in rows if r.problem == "no call"} == {
        '{"content":null,"id":"lone","role":"result"}', '{"content":"answer None","id":null,"role":"result"}'}
    for r in rows:
        parsed = json.loads(r.line)
        assert r.line == json.dumps(parsed, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    place = {r.call_id: (r.turn, r.depth) for r in rows if r.kind == "call"}
    assert place["c1"] < place["c2"] < place["c3"] == (1, 2)


def test_long_chain(tables):
    calls = [(f"k{i}", f"k{i - 1}" if i else None, 1, 300 - i, "say", "{}", None) for i in range(150)]
    rows = chat.format_chats(*tables([], calls, [], SCHEMA)).collect()
    assert {r.call_id: (r.turn, r.depth) for r in rows} == {f"k{i}": (300, i) for i in range(150)}


def test_empty_tables(tables):
    assert chat.format_chats(*tables([], [], [], [])).collect() == []
