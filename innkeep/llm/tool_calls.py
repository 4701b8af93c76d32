"""Linking the tool calls of conversations with their results.

Calls and results are joined on conversation and call id. An argument ``{"$result": "<call id>"}``
stands for the result of another call, which therefore comes first: calls get levels, each above
the levels of all calls it needs. Arguments are validated against the tool's schema, and every
linked call is written as canonical JSON: sorted keys, no spaces, so that equal calls are equal
texts.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from innkeep.llm.batches import map_texts
from innkeep.llm.components import prepare_checkpoints

TYPES = {"object": dict, "array": list, "string": str, "integer": int, "number": (int, float),
         "boolean": bool, "null": type(None)}
REFERENCE = "$result"
DEPTH = 100


def references(value: object) -> Iterator[str]:
    """Ids of the calls whose results a value stands for."""
    if isinstance(value, dict):
        if isinstance(value.get(REFERENCE), str) and len(value) == 1:
            yield value[REFERENCE]
        else:
            for x in value.values():
                yield from references(x)
    elif isinstance(value, list):
        for x in value:
            yield from references(x)


def fault(value: object, schema: dict, at: str = "arguments") -> str | None:
    """The first way in which a value departs from a schema, else None.

    Schemas may hold type, enum, properties, required, additionalProperties and items. The result
    of another call fits everywhere.
    """
    if isinstance(value, dict) and REFERENCE in value:
        return None
    if kind := schema.get("type"):
        if not isinstance(value, TYPES[kind]) or isinstance(value, bool) and kind in (
                "integer", "number"):
            return f"{at}: not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", ()):
            if name not in value:
                return f"{at}.{name}: missing"
        for name, x in sorted(value.items()):
            if name not in known:
                if schema.get("additionalProperties") is False:
                    return f"{at}.{name}: unknown"
            elif found := fault(x, known[name], f"{at}.{name}"):
                return found
    if isinstance(value, list) and "items" in schema:
        return next((f for i, x in enumerate(value)
                     if (f := fault(x, schema["items"], f"{at}[{i}]"))), None)
    return None


def escaped(text: str) -> str:
    """A text whose halves of characters, which UTF-8 cannot hold, are written as JSON escapes."""
    return re.sub("[\ud800-\udfff]", lambda half: f"\\u{ord(half[0]):04x}", text)


def canonical(value: object) -> str:
    return escaped(json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False,
                              allow_nan=False))


def read_arguments(text: str | None) -> object:
    """The value that a text holds, or None: for no JSON, infinite numbers and very deep nesting."""
    try:
        value = json.loads(text or "null")
        canonical(value)
    except (ValueError, RecursionError):
        return None
    level, depth = [value], 0
    while level := [x for v in level if isinstance(v, (dict, list))
                    for x in (v.values() if isinstance(v, dict) else v)]:
        depth += 1
        if depth > DEPTH:
            return None
    return value


def levels(calls: DataFrame) -> DataFrame:
    """Level of every call that needs another: conv_id, call_id, ``level``; null in a circle.

    One round settles one level; needs that name no call of the conversation count for nothing.
    """
    key = ["conv_id", "call_id"]
    needs = calls.select(*key, F.explode("needs").alias("need")).join(
        calls.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"])
    waiting, level, done = needs.distinct().checkpoint(), 0, []
    left = waiting.count()
    while left:
        blocked = waiting.select(*key).distinct()
        still = waiting.join(blocked.withColumnRenamed("call_id", "need"), ["conv_id", "need"],
                             "left_semi")
        # A call that still waits for one need waits with all of them, to be settled together.
        still = waiting.join(still.select(*key).distinct(), key, "left_semi").checkpoint()
        level, now = level + 1, still.count()
        settled = blocked.join(still.select(*key).distinct(), key, "left_anti")
        if now == left:
            done.append(blocked.withColumn("level", F.lit(None).cast("int")))
            break
        done.append(settled.withColumn("level", F.lit(level)))
        waiting, left = still, now
    if not done:
        return calls.select(*key, F.lit(0).alias("level")).limit(0)
    out = done[0]
    for part in done[1:]:
        out = out.union(part)
    return out


def link_tool_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """Link calls (conv_id, turn, call_id, name, arguments) with results (conv_id, call_id, result).

    Returns conv_id, call_id, turn, ``level``, ``status``, ``fault`` and ``record``, the canonical
    JSON. Within a conversation, (level, turn, call_id) is an order in which calls can run. Status
    is the first that applies of: ``no call`` (a result alone), ``not JSON``, ``unknown tool``,
    ``invalid`` (see fault), ``circular``, ``no result``, ``linked``. Of rows that repeat an id in a
    conversation, the call with the least turn and the least result count. Null arguments,
    infinite numbers and more than 100 levels of nesting are not JSON; rows without conversation or call id are left out, and so are other columns.
    """
    prepare_checkpoints(calls)
    key = ["conv_id", "call_id"]
    asked = calls.dropna(subset=key).groupBy(*key).agg(F.min(F.struct(
        "turn", "name", "arguments")).alias("c")).select(
        *key, "c.turn", "c.name", F.col("c.arguments").alias("text"))
    given = results.dropna(subset=key).groupBy(*key).agg(F.min("result").alias("result"))

    def parse(texts: list[str]) -> dict[str, pa.Array]:
        plain, needs, faults = [], [], []
        for text in texts:
            name, arguments = json.loads(text)
            value = read_arguments(arguments)
            broken = "not JSON" if value is None else "unknown tool" if name not in schemas else None
            plain.append(None if value is None else canonical(value))
            needs.append(sorted({x for x in references(value) if escaped(x) == x}))
            found = broken or fault(value, schemas[name])
            faults.append(found and escaped(found))
        return {"arguments": pa.array(plain, pa.string()),
                "needs": pa.array(needs, pa.list_(pa.string())),
                "fault": pa.array(faults, pa.string())}

    both = asked.withColumn("text", F.to_json(F.array("name", "text")))
    parsed = map_texts(both, parse, "arguments string, needs array<string>, fault string"
                       ).checkpoint()
    placed = parsed.join(levels(parsed).withColumn("waits", F.lit(True)), key, "left")
    level = F.when(F.col("waits").isNull(), 0).otherwise(F.col("level"))
    linked = placed.withColumn("level", level).withColumn("asked", F.lit(True)).join(
        given.withColumn("given", F.lit(True)), key, "full")
    status = (F.when(F.col("asked").isNull(), "no call")
              .when(F.col("fault").isin("not JSON", "unknown tool"), F.col("fault"))
              .when(F.col("fault").isNotNull(), "invalid").when(F.col("level").isNull(), "circular")
              .when(F.col("given").isNull(), "no result").otherwise("linked"))

    def write(texts: list[str]) -> dict[str, pa.Array]:
        out = []
        for text in texts:
            call, name, arguments, result = json.loads(text)
            out.append(canonical({"arguments": json.loads(arguments or "null"), "id": call,
                                  "name": name, "result": result}))
        return {"record": pa.array(out, pa.string())}

    rows = linked.select(*key, "turn", "level", status.alias("status"), "fault", F.to_json(F.array(
        F.col("call_id").cast("string"), "name", "arguments", "result")).alias("text"))
    return map_texts(rows, write, "record string")
