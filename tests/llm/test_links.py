"""Vector search and tool calls. Vectors and conversations are made up for the tests."""

import json

import numpy as np
from pyspark.sql import functions as F

from innkeep.llm import neighbours, tool_calls


def test_nearest_against_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "PART", 50)
    x = np.random.default_rng(2).normal(size=(400, 10))
    x[7] = x[11]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(x)]
    rows += [(500, None, "x"), (501, [0.0] * 10, "x"), (502, [float("nan")] * 10, "x"),
             (503, [1.0, None] * 5, "x"), (None, [1.0] * 10, "x"), (504, [1.0], "x")]
    vectors = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, rank string")
    x = x.astype(np.float32).astype(float)
    found = neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, k=5).collect()
    assert len(found) == 100
    hits = 0
    for q in range(0, 400, 20):
        scores = x @ x[q]
        best = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]
        mine = sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert all(abs(r.score - scores[r.vec_id]) < 1e-9 for r in mine)
        hits += len({r.vec_id for r in mine} & set(best))
    assert hits >= 90
    assert neighbours.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_far_vectors_are_found_when_near_ones_are_few(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=64)
    schema = "vec_id bigint, embedding array<double>"
    pair = spark.createDataFrame([(0, x.tolist()), (1, (-x).tolist())], schema)
    found = neighbours.nearest(pair, F.lit(True)).collect()
    assert {(r.query_id, r.vec_id) for r in found} == {(0, 1), (1, 0)}

    # One tight cluster opposite to the query, and a near vector whose row is repeated.
    cluster = -x + rng.normal(size=(60, 64)) / 100
    rows = [(0, x.tolist()), *[(1, (x / 2).tolist())] * 30]
    rows += [(i + 2, v.tolist()) for i, v in enumerate(cluster)]
    found = neighbours.nearest(spark.createDataFrame(rows, schema), F.col("vec_id") == 0).collect()
    best = [1, *(np.argsort(-(cluster @ x))[:19] + 2).tolist()]
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"])] == best


def looked_at(x, queries, hashes):
    """Share of the vectors that queries look at, and of their 20 nearest among these."""
    sample = np.random.default_rng(1).permutation(len(x))[:neighbours.SAMPLE]
    cells = neighbours.Cells(sample, x[sample], max(1, round(20 * len(sample) / len(x))), hashes)
    seen = neighbours.within(cells.likely(queries, x[queries]), cells.of(x))
    scores = x[queries] @ x.T
    scores[np.arange(len(queries)), queries] = -np.inf
    nearest = np.argpartition(-scores, 20, axis=1)[:, :20]
    return seen.mean(), np.take_along_axis(seen, nearest, 1).mean()


def test_the_share_searched_falls_as_clustered_tables_grow():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(100, 32))
    shares = []
    for size in (500, 5_000, 150_000):
        x = centres[rng.integers(0, 100, size)] + rng.normal(size=(size, 32)) / 5
        hashes = 1 + (size >= neighbours.CELL * 64 ** 2)
        share, recall = looked_at(x, np.arange(0, size, size // 100), hashes)
        assert recall >= 0.9
        shares.append(share)
    assert shares[0] > 2 * shares[1] > 4 * shares[2], shares


def test_two_hashes_find_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "CELL", 1)
    monkeypatch.setattr(neighbours, "PART", 100)
    rng = np.random.default_rng(5)
    x = rng.normal(size=(20, 8))[rng.integers(0, 20, 1000)] + rng.normal(size=(1000, 8)) / 5
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)],
                                    "vec_id bigint, embedding array<double>")
    found = neighbours.nearest(vectors, F.col("vec_id") % 20 == 0, k=10).collect()
    assert len(found) == len({(r.query_id, r.vec_id) for r in found}) == 500
    hits = 0
    for q in range(0, 1000, 20):
        scores = x @ x[q]
        scores[q] = -np.inf
        hits += len({r.vec_id for r in found if r.query_id == q} & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 450


SCHEMAS = {"add": {"type": "object", "required": ["a"], "additionalProperties": False,
                   "properties": {"a": {"type": "integer"}, "b": {"type": "integer"}}}}


def test_tool_calls_are_linked_in_order(spark):
    wait = '{"b": 1, "a": {"$result": "%s"}}'
    calls = spark.createDataFrame([
        (1, 5, "one", "add", '{"b": 2,  "a": 1}', "x"), (1, 6, "two", "add", wait % "one", "x"),
        (1, 3, "three", "add", wait % "two", "x"), (1, 7, "ring", "add", wait % "ring", "x"),
        (1, 8, "bad", "add", '{"a": true}', "x"), (1, 9, "text", "add", "{", "x"),
        (1, 9, "null", "add", None, "x"), (2, 1, "one", "sub", "{}", "x"),
        (2, 2, "alone", "add", '{"a": 1}', "x"), (1, 5, "one", "add", '{"b": 2,  "a": 1}', "x"),
        (None, 1, "one", "add", "{}", "x"),
    ], "conv_id bigint, turn bigint, call_id string, name string, arguments string, level string")
    results = spark.createDataFrame(
        [(1, i, f"result of {i}") for i in ("one", "two", "three", "ring", "bad", "text", "null")]
        + [(2, "one", None), (3, "lost", "x"), (None, "one", "x")],
        "conv_id bigint, call_id string, result string")
    rows = {(r.conv_id, r.call_id): r for r in
            tool_calls.link_tool_calls(calls, results, SCHEMAS).collect()}
    assert {k: (r.status, r.level) for k, r in rows.items()} == {
        (1, "one"): ("linked", 0), (1, "two"): ("linked", 1), (1, "three"): ("linked", 2),
        (1, "ring"): ("circular", None), (1, "bad"): ("invalid", 0), (1, "text"): ("not JSON", 0),
        (1, "null"): ("not JSON", 0), (2, "one"): ("unknown tool", 0),
        (2, "alone"): ("no result", 0), (3, "lost"): ("no call", None)}
    record = rows[1, "one"].record
    assert record == '{"arguments":{"a":1,"b":2},"id":"one","name":"add","result":"result of one"}'
    assert json.loads(rows[1, "two"].record)["arguments"]["a"] == {"$result": "one"}
    assert rows[1, "bad"].fault == "arguments.a: not of type integer"
    assert tool_calls.link_tool_calls(calls.limit(0), results.limit(0), SCHEMAS).count() == 0


def test_hostile_arguments_get_a_status(spark):
    arguments = {"half": ('{"a":"\\ud800"}', "linked"), "name": ('{"\\udfff":1}', "invalid"),
                 "need": ('{"a":{"$result":"\\ud800"}}', "linked"), "nan": ('{"a":NaN}', "not JSON"),
                 "huge": ('{"a":1e999}', "not JSON"), "digits": ("9" * 9000, "not JSON"),
                 "deep": ("[" * 101 + "]" * 101, "invalid"), "deeper": ("[" * 102 + "]" * 102, "not JSON"),
                 "deepest": ("[" * 200_000, "not JSON"), "closed": ("[" * 200_000 + "]" * 200_000, "not JSON")}
    calls = spark.createDataFrame([(1, 0, c, "tool", text) for c, (text, _) in arguments.items()],
                                  "conv_id bigint, turn int, call_id string, name string, arguments string")
    results = spark.createDataFrame([(1, c, "done") for c in arguments], "conv_id bigint, call_id string, result string")
    schema = {"type": "object", "additionalProperties": False, "properties": {"a": {}}}
    rows = tool_calls.link_tool_calls(calls, results, {"tool": schema}).collect()
    assert {r.call_id: r.status for r in rows} == {c: status for c, (_, status) in arguments.items()}
    half = next(r.record for r in rows if r.call_id == "half")
    assert json.loads(half)["arguments"] == {"a": "\ud800"} and "NaN" not in "".join(r.record for r in rows)
