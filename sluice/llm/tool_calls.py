"""Chat formatting: tool calls linked with their results, in an order that respects what each call
needs, as canonical JSON.

Results find their calls by identifier. A call may use the results of other calls; it then comes
after them, even when it was logged earlier. Arguments are checked against the tool's JSON schema.

``status`` of a row, and other defined results:

* ``ok``: a message, a checked call with a result, or the first result of a call;
* ``no_result``, ``invalid_arguments``, ``unknown_tool`` and ``cycle`` (the call needs itself, or
  waits for a call that does) mark calls, the last of these that applies;
* ``repeated_call``: the conversation has an earlier call with the same identifier. Results, and
  calls that need the identifier, are linked to the earlier one;
* ``orphan_result``: no such call; ``repeated_result``: the call has an earlier result;
* needed calls that don't exist are passed over; a call without identifier has no result;
* every row is kept, repeated ones too;
* a null text or content is null in the JSON; empty tables give empty results.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.staging import staged, with_positions

_HALF_PAIR = re.compile("[\ud800-\udfff]")
_KEY = ["conv_id", "call_id"]
_FIELDS = ["turn", "name", "arguments", "uses"]
_TYPES = {"string": str, "integer": int, "number": (int, float), "boolean": bool, "array": list, "object": dict, "null": type(None)}


def fits_schema(value, schema: Mapping) -> bool:
    """Whether a value fits a JSON schema; of its words, ``type``, ``enum``, ``minimum``,
    ``maximum``, ``required``, ``properties``, ``additionalProperties`` and ``items`` count."""
    kind = schema.get("type")
    if kind == "integer" and isinstance(value, float) and value.is_integer():
        kind = "number"
    if kind and (not isinstance(value, _TYPES[kind]) or isinstance(value, bool) and kind in ("integer", "number")):
        return False
    if "enum" in schema and value not in schema["enum"]:
        return False
    if isinstance(value, (int, float)) and not schema.get("minimum", value) <= value <= schema.get("maximum", value):
        return False
    if isinstance(value, dict):
        known = schema.get("properties", {})
        if not set(schema.get("required", ())) <= set(value):
            return False
        if schema.get("additionalProperties") is False and not set(value) <= set(known):
            return False
        return all(fits_schema(value[k], s) for k, s in known.items() if k in value)
    if isinstance(value, list) and "items" in schema:
        return all(fits_schema(v, schema["items"]) for v in value)
    return True


def canonical(value) -> str:
    """JSON with sorted keys and without white space: equal values have equal texts. Half of a surrogate pair
    stays escaped; numbers that JSON can't hold raise ``ValueError``."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False, allow_nan=False)
    return _HALF_PAIR.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def parsed(text: str):
    """The value of a JSON text; ``NaN`` and infinities are not JSON."""

    def refuse(name: str):
        raise ValueError(f"{name} is not JSON")

    return json.loads(text, parse_constant=refuse)


def _order_calls(calls: DataFrame) -> DataFrame:
    """Add ``at``, the turn at which a call can stand, and ``depth``, the longest chain of calls
    that it needs; both null where calls wait for each other. One round for each depth."""
    key = ["conv_id", "call_id"]
    needs = calls.select(*key, F.explode(F.array_distinct("uses")).alias("need"))
    known = calls.select("conv_id", F.col("call_id").alias("need"))
    needs = staged(needs.join(known, ["conv_id", "need"]), "needs")
    waiting = needs.groupBy(*key).agg(F.count("*").alias("needed"))
    state = staged(
        calls.join(waiting, key, "left").select(*key, "turn", F.coalesce("needed", F.lit(0)).alias("needed")), "calls"
    )
    done = state.where("needed = 0").select(*key, F.col("turn").alias("at"), F.lit(0).alias("depth"))
    placed, depth = staged(done, "placed"), 0
    while True:
        depth += 1
        ready = placed.select("conv_id", F.col("call_id").alias("need"), "at", "depth")
        now = (
            needs.join(ready, ["conv_id", "need"])
            .groupBy(*key)
            .agg(F.count("*").alias("found"), F.max("at").alias("latest"), F.max("depth").alias("deepest"))
            .where(F.col("deepest") == depth - 1)
            .join(state, key)
            .where("found = needed")
            .select(*key, F.greatest("turn", "latest").alias("at"), F.lit(depth).alias("depth"))
        )
        now = staged(now, "placed")
        if now.isEmpty():
            return calls.join(placed, key, "left")
        placed = placed.union(now)


def _repeated_calls(calls: DataFrame, ordered: DataFrame, firsts: DataFrame) -> DataFrame:
    """The calls that come after the first of their identifier, with ``at`` and ``depth`` behind it and
    behind all that they need. ``firsts``: those of the ordered calls that have such repeats."""
    row = [*_KEY, *_FIELDS]
    first = firsts.select(F.col("conv_id").alias("first_conv"), F.col("call_id").alias("first_id"), F.struct(*_FIELDS).alias("first"))
    is_first = F.struct(*_FIELDS).eqNullSafe(F.col("first")).cast("int")
    # Equal rows are one group here; of those equal to the first call, one is that call itself.
    repeated = (
        calls.join(first, F.col("conv_id").eqNullSafe(F.col("first_conv")) & (F.col("call_id") == F.col("first_id")))
        .groupBy(*row)
        .agg((F.count("*") - F.max(is_first)).cast("int").alias("copies"))
        .where("copies > 0")
    )
    needs = F.array_union(F.array("call_id"), F.coalesce("uses", F.array().cast("array<string>")))
    known = ordered.select(F.col("conv_id").alias("known_conv"), F.col("call_id").alias("known_id"), "at", "depth")
    placed = F.every(F.col("depth").isNotNull())
    return (
        repeated.select(*row, "copies", F.explode(needs).alias("need"))
        .join(known, F.col("conv_id").eqNullSafe(F.col("known_conv")) & (F.col("need") == F.col("known_id")))
        .groupBy(*row, "copies")
        .agg(F.when(placed, F.greatest("turn", F.max("at"))).alias("at"), F.when(placed, F.max("depth") + 1).alias("depth"))
        .select(*row, "at", "depth", F.explode(F.array_repeat(F.lit(True), F.col("copies"))).alias("repeated"))
    )


def format_chats(messages: DataFrame, calls: DataFrame, results: DataFrame, schemas: Mapping[str, Mapping]) -> DataFrame:
    """One row for each message, call and result: ``conv_id``, ``position`` (from 0, without gaps),
    ``role``, ``call_id``, ``status`` and ``json``.

    ``messages``: ``conv_id``, ``turn``, ``role``, ``text``. ``calls``: ``conv_id``, ``turn``,
    ``call_id``, ``name``, ``arguments`` (JSON), ``uses`` (identifiers of calls). ``results``:
    ``conv_id``, ``turn``, ``call_id``, ``content``. ``schemas``: each tool's arguments.
    """
    key, fields = _KEY, _FIELDS
    named = (
        calls.where("call_id IS NOT NULL").groupBy(*key)
        .agg(F.min(F.struct(*fields)).alias("c"), F.count("*").alias("calls")).select(*key, "c.*", "calls")
    )
    ordered = staged(_order_calls(named), "ordered-calls")
    answers = results.where("call_id IS NOT NULL").groupBy(*key).agg(F.min(F.struct("turn", "content")).alias("answer"))

    @F.udf("struct<arguments: string, status: string>", useArrow=True)
    def checked(name, arguments):
        if name not in schemas:
            status = "unknown_tool"
        else:
            status = "ok"
        try:
            value = parsed(arguments)
            if status == "ok" and not fits_schema(value, schemas[name]):
                status = "invalid_arguments"
            return canonical(value), status
        except (TypeError, ValueError, RecursionError):  # the last one: nested too deeply
            return canonical(arguments), "invalid_arguments" if status == "ok" else status

    @F.udf("string", useArrow=True)
    def message_json(role, text):
        return canonical({"role": role, "content": text})

    @F.udf("string", useArrow=True)
    def call_json(call_id, name, arguments):
        # The arguments are canonical already.
        return f'{{"arguments":{arguments},"id":{canonical(call_id)},"name":{canonical(name)},"role":"call"}}'

    @F.udf("string", useArrow=True)
    def result_json(call_id, content):
        return canonical({"role": "result", "id": call_id, "content": content})

    null = F.lit(None)
    single = calls.where("call_id IS NULL").select("conv_id", null.cast("string").alias("call_id"), *fields, F.col("turn").alias("at"), F.lit(0).alias("depth"))
    listed = ordered.select(*key, *fields, "at", "depth").union(single).withColumn("repeated", F.lit(False))
    firsts = staged(ordered.where("calls > 1").select(*key, *fields), "repeated-calls")
    if not firsts.isEmpty():
        listed = listed.union(_repeated_calls(calls, ordered, firsts))
    all_calls = listed.join(answers, key, "left").withColumn("checked", checked("name", "arguments"))
    call_status = (
        F.when(F.col("repeated"), "repeated_call")
        .when(F.col("depth").isNull(), "cycle")
        .when(F.col("checked.status") != "ok", F.col("checked.status"))
        .when(F.col("answer").isNull(), "no_result")
        .otherwise("ok")
    )
    last = F.lit(2**31 - 1)
    call_rows = all_calls.select(
        "conv_id", F.coalesce("at", "turn").alias("at"), F.coalesce("depth", last).alias("depth"),
        F.when(F.col("repeated"), 3).otherwise(1).alias("kind"), "call_id",
        F.lit("call").alias("role"), call_status.alias("status"), call_json("call_id", "name", "checked.arguments").alias("json"),
    )
    linked = results.join(ordered.select(*key, F.col("at").alias("call_at"), F.col("turn").alias("call_turn"), "depth"), key, "left").join(answers, key, "left")
    result_rows = linked.select(
        "conv_id", F.coalesce("call_at", "call_turn", "turn").alias("at"), F.coalesce("depth", last).alias("depth"), F.lit(2).alias("kind"), "call_id",
        F.lit("result").alias("role"),
        F.when(F.col("call_turn").isNull(), "orphan_result")
        .when(F.struct("turn", "content").eqNullSafe(F.col("answer")), "ok")
        .otherwise("repeated_result").alias("status"),
        result_json("call_id", "content").alias("json"),
    )
    message_rows = messages.select(
        "conv_id", F.col("turn").alias("at"), F.lit(-1).alias("depth"), F.lit(0).alias("kind"), null.cast("string").alias("call_id"),
        "role", F.lit("ok").alias("status"), message_json("role", "text").alias("json"),
    )
    rows = message_rows.union(call_rows).union(result_rows)
    # A result follows its own call at once, before repeats of that call.
    placed = with_positions(rows, ["conv_id", "at", "depth", "call_id", "kind", "json"], "chats")
    starts = placed.groupBy(F.col("conv_id").alias("started")).agg(F.min("position").alias("start"))
    return placed.join(starts, F.col("conv_id").eqNullSafe(F.col("started"))).select(
        "conv_id", (F.col("position") - F.col("start")).alias("position"), "role", "call_id", "status", "json"
    )
