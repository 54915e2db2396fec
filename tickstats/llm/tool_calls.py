"""Tool calls of conversations, linked with their results and put in a usable order.

Calls and results meet in a join on their identifiers. A call may need the results of others:
its level is one more than the highest of theirs, found for each conversation in one grouped
pass over its identifiers. Arguments are checked against the tool's schema, and each linked pair
becomes one line of canonical JSON: sorted keys, no spaces."""

from __future__ import annotations

import json
import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["conv_id", "call_id"]
KINDS = {"object": dict, "array": list, "string": str, "boolean": bool, "null": type(None)}


def linked_calls(calls: DataFrame, results: DataFrame, schemas: dict[str, dict]) -> DataFrame:
    """(conv_id, call_id, level, n_results, problem, line) for every distinct call, and for every
    distinct result whose call is lost.

    ``calls`` has conv_id long, call_id string, name string, arguments string (JSON) and needs
    array<string> (identifiers in the same conversation); ``results`` has conv_id, call_id and
    content. ``schemas`` holds a JSON schema for the arguments of each tool.

    Order calls by level to have each after those it needs. level is null in a circle of calls
    and behind one. problem says what is wrong with the call, or is null: ``unknown tool``,
    ``not JSON`` (which numbers beyond the range of doubles and halves of surrogate pairs are not
    either), a breach of the schema, ``repeated identifier`` where different calls share one,
    ``missing need``, ``circle``, ``no result`` or ``no call``. Equal calls are one call, and n_results
    counts the rows of its results, of which the least in text order is written. Rows without
    an identifier can't be linked and are left out."""
    named = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    calls = calls.where(named).select(*KEY, "name", "arguments", "needs").distinct()
    answers = results.where(named).groupBy(*KEY, "content").agg(F.count("*").alias("n"))
    first = F.struct(F.col("content").isNull(), "content")
    answered = answers.groupBy(*KEY).agg(F.min(first)["content"].alias("content"), F.sum("n").alias("n_results"))
    order = calls.select(*KEY, "needs").groupBy("conv_id").applyInArrow(_levels, "conv_id long, call_id string, calls int, level int, lost boolean")
    linked = calls.join(order, KEY).drop("needs").join(answered, KEY, "left").select(*KEY, "name", "arguments", "calls", "level", "lost", "content", "n_results")
    # Results without a call: all of them, since no call says which one counts.
    alone = answers.join(calls.select(*KEY).distinct(), KEY, "left_anti").select(
        *KEY, F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("arguments"), F.lit(0).alias("calls"),
        F.lit(None).cast("int").alias("level"), F.lit(False).alias("lost"), "content", F.col("n").alias("n_results"),
    )
    kind = "conv_id long, call_id string, level int, n_results long, problem string, line string"
    return linked.unionByName(alone).mapInPandas(_written(schemas), kind)


def _levels(conversation: pa.Table) -> pa.Table:
    """(conv_id, call_id, calls, level, lost) of each identifier of one conversation: how many
    calls bear it, its level (null in and behind circles), and whether it needs an identifier
    that isn't there. Only identifiers come here, no arguments or contents."""
    names = conversation["call_id"].to_pylist()
    times = Counter(names)
    needs: dict[str, set] = {name: set() for name in times}
    for name, given in zip(names, conversation["needs"].to_pylist()):
        needs[name].update(given or ())
    open_needs = {name: len(n & times.keys()) for name, n in needs.items()}
    needed_by: dict[str, list] = {}
    for name, n in needs.items():
        for other in n & times.keys():
            needed_by.setdefault(other, []).append(name)
    level = {}
    ready = [name for name, n in open_needs.items() if n == 0]
    depth = 0
    while ready:
        level.update(dict.fromkeys(ready, depth))
        after = []
        for name in ready:
            for other in needed_by.get(name, ()):
                open_needs[other] -= 1
                if open_needs[other] == 0:
                    after.append(other)
        ready, depth = after, depth + 1
    lost = [not n <= times.keys() for n in needs.values()]
    conv = pa.repeat(conversation["conv_id"][0], len(times))
    return pa.table({
        "conv_id": conv, "call_id": pa.array(list(times), pa.string()), "calls": pa.array(list(times.values()), pa.int32()),
        "level": pa.array([level.get(name) for name in times], pa.int32()), "lost": pa.array(lost),
    })


def breach(value, schema: dict, at: str = "arguments") -> str | None:
    """The first breach of a schema's type, enum, required, properties, additionalProperties
    and items, or None."""
    kind = schema.get("type")
    if kind in ("number", "integer"):
        fits = isinstance(value, (int, float)) and not isinstance(value, bool) and (kind == "number" or value % 1 == 0)
    else:
        fits = kind is None or isinstance(value, KINDS[kind])
    if not fits:
        return f"{at}: not of type {kind}"
    if "enum" in schema and value not in schema["enum"]:
        return f"{at}: not an allowed value"
    if isinstance(value, dict):
        known = schema.get("properties", {})
        for name in schema.get("required", []):
            if name not in value:
                return f"{at}: no {name}"
        for name, item in value.items():
            if name not in known and schema.get("additionalProperties") is False:
                return f"{at}: unknown {name}"
            if name in known and (found := breach(item, known[name], f"{at}.{name}")):
                return found
    if isinstance(value, list) and "items" in schema:
        return next((found for k, x in enumerate(value) if (found := breach(x, schema["items"], f"{at}[{k}]"))), None)
    return None


def read(text: str):
    """The value of a JSON text, or a ValueError where canonical JSON can't hold it."""
    value = json.loads(text, parse_constant=_refused, parse_float=_finite)
    canonical(value).encode()  # fails on half a surrogate pair
    return value


def _refused(name: str):
    raise ValueError(f"{name} isn't JSON")


def _finite(text: str) -> float:
    number = float(text)
    if not math.isfinite(number):
        raise ValueError(f"{text} is out of range")
    return number


def canonical(value) -> str:
    return json.dumps(value, ensure_ascii=False, sort_keys=True, separators=(",", ":"))


def _written(schemas: dict[str, dict]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.astype(object).where(batch.notna(), None)
            out = []
            for conv, call, name, text, calls, level, lost, content, n in batch.itertuples(index=False):
                try:
                    arguments, problem = read(text or ""), None
                except (ValueError, RecursionError):
                    arguments, problem = text, "not JSON"
                if not calls:
                    problem = "no call"
                elif name not in schemas:
                    problem = "unknown tool"
                problem = problem or breach(arguments, schemas[name])
                problem = problem or ("repeated identifier" if calls > 1 else "missing need" if lost else "circle" if level is None else None if n else "no result")
                line = canonical({"arguments": arguments, "id": call, "name": name, "result": content})
                out.append((conv, call, level, n or 0, problem, line))
            yield pd.DataFrame(out, columns=["conv_id", "call_id", "level", "n_results", "problem", "line"]).astype({"level": "Int32"})

    return run
