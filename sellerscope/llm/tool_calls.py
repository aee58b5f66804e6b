"""Tool calls of conversations: linked to their results, ordered, validated and written as canonical JSON.

Everything is DataFrame functions and joins on the identifier of a call, so a long
conversation is spread over tasks like any other rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellerscope.llm.stages import written

#: For each JSON type that a schema can ask for, the names under which parsed values come.
TYPE_PATTERNS = {
    "string": "STRING",
    "integer": "BIGINT|DECIMAL\\([0-9]+,0\\)",
    "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "boolean": "BOOLEAN",
    "array": "ARRAY.*",
    "object": "OBJECT.*",
    "null": "VOID",
}
_KEYS = ["conv_id", "call_id"]


def linked_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """Link, order, validate and serialise the tool calls and results in ``messages``.

    ``messages``: conv_id, turn, kind (``call`` or ``result``), call_id, name, body
    (arguments or result; arguments are JSON) and needs (array: ids of the calls whose
    results the arguments use). ``tools``: name, types (map from property to JSON
    type) and required (array of properties); of repeated names any one counts. Rows of any
    other kind are plain turns: kind is the role of who speaks, body the text.

    Returns one row per row of ``messages``:

    * conv_id, turn, kind, call_id
    * step: sorting a conversation by (step, turn) puts every call before its result
      and after the results that it needs. Null for rows without such a place: those
      without an id or a call, repeated ones, and calls in or behind a cycle. A plain turn
      comes after everything with an earlier turn
    * problems, an array that is empty if all is well: ``no_id``, ``repeated_id`` (an
      earlier row has the same kind and id), ``no_call``, ``no_result``, ``unknown_need``,
      ``cycle``, ``invalid_json`` (no JSON object), ``unknown_tool``, ``missing:p``,
      ``unexpected:p``, ``wrong_type:p``
    * message: one JSON object with sorted keys and no white space; a result carries
      the name of its call. A body that isn't JSON is kept as a string, as is that of a plain turn
    """
    rows = messages.select(*_KEYS, "turn", "kind", "name", "body", "needs").withColumn("row", F.monotonically_increasing_id())
    rows = written(rows, "messages")
    is_plain = F.coalesce(~F.col("kind").isin("call", "result"), F.lit(False))
    plain, rows = rows.filter(is_plain), rows.filter(~is_plain)
    has_id = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()
    place = F.struct("turn", "row", "name")
    links = rows.filter(has_id).groupBy(*_KEYS)
    links = links.agg(*(F.min(F.when(F.col("kind") == kind, place)).alias(kind) for kind in ("call", "result")))
    calls = rows.filter(has_id & (F.col("kind") == "call")).join(links, _KEYS).filter("row = call.row")
    levels = written(_levels(written(calls.select(*_KEYS, "needs"), "calls")), "levels")
    linked = rows.filter(has_id).join(links, _KEYS, "left").join(levels, _KEYS, "left")
    linked = linked.unionByName(rows.filter(~has_id), allowMissingColumns=True)
    plain = _plain_turns(plain, links.join(levels, _KEYS))

    tools = tools.dropDuplicates(["name"]).select(F.col("name").alias("tool"), "types", "required")
    is_call = F.col("kind") == "call"
    first = F.when(is_call, F.col("call.row")).otherwise(F.col("result.row"))
    value = F.try_parse_json("body")
    linked = linked.join(tools, (linked["name"] == tools["tool"]) & (linked["kind"] == "call"), "left").select(
        "*",
        F.coalesce(value, F.col("body").cast("variant")).alias("value"),
        F.when(is_call, value.try_cast("map<string, variant>")).alias("fields"),
        (F.col("row") == first).alias("is_first"),
    )
    general = {
        "no_id": ~has_id,
        "repeated_id": has_id & ~F.col("is_first"),
        "no_call": has_id & ~is_call & F.col("call").isNull(),
        "no_result": has_id & is_call & F.col("result").isNull(),
        "unknown_need": is_call & F.col("is_first") & F.col("unknown_need"),
        "cycle": is_call & F.col("is_first") & F.col("level").isNull(),
        "invalid_json": is_call & F.col("fields").isNull(),
        "unknown_tool": is_call & F.col("tool").isNull(),
    }
    problems = F.array_compact(F.concat(F.array(*(F.when(c, F.lit(p)) for p, c in general.items())), _schema_problems()))
    content = F.col("value").alias("content")
    as_call = F.struct(F.col("value").alias("arguments"), F.col("call_id").alias("id"), "name", F.lit("call").alias("type"))
    as_result = F.struct(content, F.col("call_id").alias("id"), F.coalesce("name", "call.name").alias("name"), F.lit("result").alias("type"))
    linked = linked.select(
        "conv_id",
        "turn",
        "kind",
        "call_id",
        F.when(F.col("is_first"), 2 * F.col("level") + F.when(is_call, 0).otherwise(1)).alias("step"),
        problems.alias("problems"),
        F.when(is_call, F.to_json(as_call)).otherwise(F.to_json(as_result)).alias("message"),
    )
    return linked.unionByName(plain)


def _plain_turns(plain: DataFrame, placed: DataFrame) -> DataFrame:
    """Messages of turns that are neither call nor result, each at the highest step that an earlier turn has.

    ``placed`` has the first call and result of each id, and their level.
    """
    steps = F.array(*(F.struct(F.col(kind)["turn"].alias("since"), (2 * F.col("level") + i).alias("top")) for i, kind in enumerate(("call", "result"))))
    firsts = placed.select(F.col("conv_id").alias("conv"), F.explode(steps).alias("x")).filter("x.since is not null")
    firsts = firsts.groupBy("conv", F.col("x.top").alias("top")).agg(F.min("x.since").alias("since"))
    order = Window.partitionBy("conv").orderBy("since", "top")
    # A conversation has one row for each step here, however many turns it has.
    spans = firsts.select("conv", "since", F.lead("since").over(order).alias("until"), F.max("top").over(order).alias("top"))
    inside = (F.col("turn") > F.col("since")) & (F.col("until").isNull() | (F.col("turn") <= F.col("until")))
    message = F.struct(F.col("body").alias("content"), F.col("kind").alias("role"), F.lit("message").alias("type"))
    return plain.join(spans, (F.col("conv_id") == F.col("conv")) & inside, "left").select(
        "conv_id",
        "turn",
        "kind",
        "call_id",
        F.coalesce("top", F.lit(0)).alias("step"),
        F.array().cast("array<string>").alias("problems"),
        F.to_json(message).alias("message"),
    )


def _schema_problems() -> Column:
    """What the arguments in ``fields`` break of ``types`` and ``required``; empty where either side is missing."""

    def wrong(name: Column) -> Column:
        found, wanted = F.schema_of_variant(F.col("fields")[name]), F.col("types")[name]
        fits = reduce(lambda a, b: a | b, [(wanted == t) & found.rlike(f"^({p})$") for t, p in TYPE_PATTERNS.items()])
        return F.when(wanted.isNull(), F.concat(F.lit("unexpected:"), name)).when(~fits, F.concat(F.lit("wrong_type:"), name))

    missing = F.filter("required", lambda name: ~F.map_contains_key("fields", name))
    found = F.concat(F.transform(missing, lambda name: F.concat(F.lit("missing:"), name)), F.transform(F.map_keys("fields"), wrong))
    return F.coalesce(found, F.array().cast("array<string>"))


def _levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level, unknown_need) of calls that aren't in or behind a cycle.

    Level 0 needs no other call, and every other level needs one of the level before.
    Each round is one level of the whole table; only needs that are still open remain.
    """
    needs = calls.select(*_KEYS, F.explode("needs").alias("need")).distinct()
    there = calls.select("conv_id", F.col("call_id").alias("need"))
    unknown = needs.join(there, ["conv_id", "need"], "left_anti").select(*_KEYS).distinct().withColumn("unknown_need", F.lit(True))
    needs = written(needs.join(there, ["conv_id", "need"], "left_semi"), "needs")
    ready = written(calls.select(*_KEYS).join(needs, _KEYS, "left_anti"), "level")
    levels, level = ready.withColumn("level", F.lit(0)), 0
    while not needs.isEmpty():
        left = written(needs.join(ready.select("conv_id", F.col("call_id").alias("need")), ["conv_id", "need"], "left_anti"), "needs")
        ready = written(needs.select(*_KEYS).distinct().join(left, _KEYS, "left_anti"), "level")
        if ready.isEmpty():
            break
        needs, level = left, level + 1
        levels = levels.unionByName(ready.withColumn("level", F.lit(level)))
    return levels.join(unknown, _KEYS, "left")
