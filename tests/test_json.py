"""Strict JSON parsing, syntax verdicts and the prohibited-content walk (inputs made up for the tests)."""

from tallyline.operators import envelopes

DOCS = [
    ("ok", '{"mode": "planning", "a": 1}'),
    ("trailing", '{"a": 1} x'),
    ("two", '{"a": 1} {"b": 2}'),
    ("comma", '{"a": 1}, "b": 2'),
    ("array", "[1, 2]"),
    ("nan", '{"a": NaN}'),
    ("dup", '{"a": 1, "a": {"password": "x"}}'),
    ("space", '  {"a": true}\n'),
    ("short", "{"),
    ("blank", ""),
    ("secret", '{"x": [{"Bearer": "Bearer abc"}, "aaaaaaaaaaaaaaaaaaaaaaa.bbbbbbbbbbbbbbbbbbbbbbbb.cccccccccccccccccccccccccc"]}'),
]


def frame(spark):
    rows = [(d, "2024-01-01 00:00:00", b) for d, b in DOCS]
    return spark.createDataFrame(rows, "document_id string, received_at string, body string")


def test_syntax_verdicts(spark):
    got = {r.document_id: r for r in envelopes.check_envelope_syntax(frame(spark)).collect()}
    passing = {d for d, r in got.items() if r.code is None}
    assert passing == {"ok", "dup", "space", "secret"}
    assert got["trailing"].is_object is False and got["array"].code == "INVALID_EXECUTION_ENVELOPE"
    assert got["blank"].length == 0


def test_prohibited_content_paths(spark):
    got = {(r.document_id, r.path, r.kind) for r in envelopes.scan_prohibited_content(spark, frame(spark)).collect()}
    assert ("dup", "$.a.password", "name") in got
    assert ("secret", "$.x[0].Bearer", "token_value") in got
    assert ("secret", "$.x[1]", "token_value") in got
    assert not any(d == "ok" for d, _, _ in got)


def test_fields_by_mode(spark):
    got = {r.document_id: r for r in envelopes.check_envelope_fields(frame(spark)).collect()}
    ok = got["ok"]
    assert ok.mode == "planning" and ok.known_mode
    assert "parameters" in ok.missing and ok.unknown == ["a"]
