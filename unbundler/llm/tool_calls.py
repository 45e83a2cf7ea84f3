"""Link tool calls with their results in chat transcripts and write every event as canonical JSON.

DataFrame functions only. Calls and results meet by a hash join on conversation and call id. Each
conversation is put in an order in which a result follows its call and a call follows the one whose
result it uses, however the log was shuffled, and otherwise keeps the order of the log. Arguments are
checked against the tools' JSON schemas. JSON is canonical: keys sorted at every level, no white space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from unbundler.operators.ids import assign_consecutive_ids
from unbundler.operators.joins import checked_broadcast
from unbundler.session import new_workspace

_SCHEMA = "struct<properties: map<string, struct<type: string, enum: array<string>>>, required: array<string>, additionalProperties: boolean>"
# What a JSON schema type may look like once parsed.
_TYPES = {
    "string": "STRING", "boolean": "BOOLEAN", "integer": "BIGINT", "number": "(BIGINT|DECIMAL|DOUBLE|FLOAT).*",
    "array": "ARRAY.*", "object": "OBJECT.*", "null": "VOID",
}


def _argument_errors(parsed: Column, schema: Column) -> Column:
    """What is wrong with a call's arguments, as sorted texts: unknown names, missing ones, wrong types or values."""
    given = F.when(F.schema_of_variant(parsed).startswith("OBJECT"), parsed.cast("map<string, variant>"))
    properties = F.coalesce(schema["properties"], F.create_map().cast("map<string, struct<type: string, enum: array<string>>>"))
    names = F.map_keys(given)
    nothing = F.array().cast("array<string>")
    missing = F.transform(F.array_except(F.coalesce(schema["required"], nothing), names), lambda n: F.concat(F.lit("missing "), n))
    extra = F.when(
        F.coalesce(schema["additionalProperties"], F.lit(True)), nothing
    ).otherwise(F.transform(F.array_except(names, F.map_keys(properties)), lambda n: F.concat(F.lit("unexpected "), n)))
    types = F.create_map(*[F.lit(x) for pair in _TYPES.items() for x in pair])

    def fits(name: Column) -> Column:
        rule, value = F.element_at(properties, name), F.element_at(given, name)
        typed = F.regexp_like(F.schema_of_variant(value), F.concat(F.lit("^("), F.coalesce(F.element_at(types, rule["type"]), F.lit(".*")), F.lit(")$")))
        return typed & (rule["enum"].isNull() | F.array_contains(rule["enum"], value.cast("string")))

    wrong = F.transform(
        F.filter(F.array_intersect(names, F.map_keys(properties)), lambda n: ~F.coalesce(fits(n), F.lit(False))),
        lambda n: F.concat(F.lit("invalid "), n),
    )
    return F.when(given.isNull(), F.array(F.lit("malformed arguments"))).otherwise(F.sort_array(F.concat(missing, extra, wrong)))


def _ordered_calls(calls: DataFrame, results: DataFrame, stage: str) -> DataFrame:
    """Calls with ``late``, the last log place among them and the calls and results they build on, and ``depth``, how many calls those are.

    Every pass doubles the distance that a call looks back, so a chain of n calls takes log2(n) passes.
    Calls whose chain runs in a circle keep their place in the log and are marked.
    """
    spark = calls.sparkSession
    first = calls.where("first")
    known = first.select("conv_id", F.col("id").alias("after"), F.lit(True).alias("known"))
    answers = results.where("first").select("conv_id", "id", F.col("place").alias("answer"))
    # A call need not wait for its own result, but those that use the result must: they get ``passed``.
    chain = (
        first.join(known, ["conv_id", "after"], "left").join(answers, ["conv_id", "id"], "left")
        .select(
            "conv_id", "id", F.when(F.col("known"), F.col("after")).alias("up"), F.col("place").alias("late"),
            F.greatest("place", "answer").alias("passed"), F.lit(0).cast("long").alias("depth"),
        )
        .withColumn("depth", F.when(F.col("up").isNull(), 0).otherwise(1).cast("long"))
    )
    # No chain is longer than the calls of its conversation.
    longest = first.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    reach, number = 1, 0
    while True:
        chain.write.parquet(f"{stage}/chain_{number}")
        chain = spark.read.parquet(f"{stage}/chain_{number}")
        if reach > 2 * longest or chain.where("up IS NOT NULL").isEmpty():
            break
        above = chain.select(
            "conv_id", F.col("id").alias("up"), F.col("up").alias("next"), F.col("passed").alias("passed_up"), F.col("depth").alias("depth_up")
        )
        chain = chain.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "id", F.col("next").alias("up"), F.greatest("late", "passed_up").alias("late"), F.greatest("passed", "passed_up").alias("passed"),
            (F.col("depth") + F.coalesce("depth_up", F.lit(0))).alias("depth"),
        )
        reach, number = reach * 2, number + 1
    circular = F.col("up").isNotNull()
    return chain.select("conv_id", "id", circular.alias("circular"), F.when(~circular, F.col("late")).alias("late"), F.when(circular, 0).otherwise(F.col("depth")).alias("depth"))


def link_tool_calls(messages: DataFrame, tools: DataFrame) -> DataFrame:
    """``(conv_id, position, kind, call_id, status, errors, json)``: every message, call and result, in order.

    ``messages`` has conv_id, turn, role, text, tool_calls (an array of id, name, arguments as JSON text, and
    after, the id of the call whose result it uses) and tool_call_id (on results, whose role is ``tool``).
    ``tools`` has name and parameters (a JSON schema; types, required and allowed names and values are
    checked at its top level). ``position`` counts from 0 in each conversation.

    A call is ``linked``, ``unanswered``, ``repeated`` (its id was used before) or ``circular``; a result is
    ``linked``, ``orphan`` or ``repeated`` (the call already had one). Nothing is dropped or multiplied: of several equal
    events one is the first and the others repeat it. NULL ids link with nothing, and a NULL turn comes first.
    Ties in the log are broken by content.
    """
    stage = new_workspace(messages.sparkSession, "chat")
    rows = messages.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.coalesce(F.col("turn").cast("long"), F.lit(-1).cast("long")).alias("turn"),
        F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"), "tool_calls", F.col("tool_call_id").cast("string").alias("tool_call_id"),
    )
    tie = F.xxhash64("role", "text", "tool_call_id")
    calls = rows.select("conv_id", "turn", tie.alias("tie"), F.posexplode("tool_calls").alias("n", "c")).select(
        "conv_id", F.struct("turn", "tie", (F.col("n") + 1).alias("n")).alias("place"), "c.id", "c.name", "c.arguments", "c.after"
    )
    results = rows.where("role = 'tool'").select(
        "conv_id", F.struct("turn", tie.alias("tie"), F.lit(0).alias("n")).alias("place"), F.col("tool_call_id").alias("id"), "text"
    )

    def marked(events: DataFrame, name: str) -> DataFrame:
        """Events with whether they are the first of their id; a number given to each keeps equal ones apart."""
        events.withColumn("place", F.struct("place.*", F.monotonically_increasing_id().alias("copy"))).write.parquet(f"{stage}/{name}_numbered")
        events = events.sparkSession.read.parquet(f"{stage}/{name}_numbered")
        firsts = events.groupBy("conv_id", "id").agg(F.min("place").alias("first_place"))
        events.join(firsts, ["conv_id", "id"], "left").withColumn(
            "first", F.coalesce(F.col("place") == F.col("first_place"), F.lit(False))
        ).drop("first_place").write.parquet(f"{stage}/{name}")
        return events.sparkSession.read.parquet(f"{stage}/{name}")

    calls, results = marked(calls, "calls"), marked(results, "results")
    chain = _ordered_calls(calls, results, stage)
    chain.select("conv_id", "id", "circular", "late", "depth").write.parquet(f"{stage}/order")
    chain = messages.sparkSession.read.parquet(f"{stage}/order")
    answered = results.where("first").select("conv_id", "id", F.lit(True).alias("answered"))

    schemas = tools.where("name IS NOT NULL").groupBy("name").agg(F.max("parameters").alias("parameters")).select(
        "name", F.from_json("parameters", _SCHEMA).alias("schema"), F.lit(True).alias("listed")
    )
    parsed = F.try_parse_json("arguments")
    checked = (
        calls.join(checked_broadcast(schemas), "name", "left").join(chain, ["conv_id", "id"], "left").join(answered, ["conv_id", "id"], "left")
        .withColumn("parsed", parsed)
    )
    status = F.when(~F.col("first"), "repeated").when(F.col("circular"), "circular").when(F.col("answered"), "linked").otherwise("unanswered")
    call_events = checked.select(
        "conv_id", F.greatest("place", "late").alias("late"), (2 * F.coalesce("depth", F.lit(0))).alias("depth"), "place", F.lit("call").alias("kind"),
        F.col("id").alias("call_id"), status.alias("status"),
        F.when(F.col("listed").isNull(), F.array(F.lit("unknown tool"))).otherwise(_argument_errors(F.col("parsed"), F.col("schema"))).alias("errors"),
        F.to_json(F.struct(F.col("parsed").alias("arguments"), "id", F.when(F.col("parsed").isNull(), F.col("arguments")).alias("invalid_arguments"), "name")).alias("json"),
    )
    known = calls.where("first").select("conv_id", "id", F.lit(True).alias("called"))
    result_events = results.join(known, ["conv_id", "id"], "left").join(chain, ["conv_id", "id"], "left").select(
        "conv_id", F.greatest("place", "late").alias("late"), (2 * F.coalesce("depth", F.lit(0)) + 1).alias("depth"), "place", F.lit("result").alias("kind"),
        F.col("id").alias("call_id"), F.when(F.col("called").isNull(), "orphan").when(F.col("first"), "linked").otherwise("repeated").alias("status"),
        F.array().cast("array<string>").alias("errors"),
        F.to_json(F.struct(F.col("text").alias("content"), F.lit("tool").alias("role"), F.col("id").alias("tool_call_id"))).alias("json"),
    )
    plain = F.struct("turn", tie.alias("tie"), F.lit(0).alias("n"), F.lit(0).cast("long").alias("copy"))
    message_events = rows.where("role IS NULL OR role != 'tool'").select(
        "conv_id", plain.alias("late"), F.lit(0).cast("long").alias("depth"), plain.alias("place"), F.lit("message").alias("kind"),
        F.lit(None).cast("string").alias("call_id"), F.lit("plain").alias("status"), F.array().cast("array<string>").alias("errors"),
        F.to_json(F.struct(F.col("text").alias("content"), "role")).alias("json"),
    )
    message_events.unionByName(call_events).unionByName(result_events).write.parquet(f"{stage}/events")
    events = messages.sparkSession.read.parquet(f"{stage}/events").withColumn("tie", F.xxhash64("json"))
    # Numbered by a range sort over all conversations, so that a very long one is spread over tasks. Its keys
    # are short, since a sample of them goes to the driver.
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "late", "depth", "place", "kind", "tie")]
    numbered = assign_consecutive_ids(events, order, 0, "number")
    starts = numbered.groupBy("conv_id").agg(F.min("number").alias("start")).withColumnRenamed("conv_id", "own")
    return numbered.join(starts, F.col("conv_id").eqNullSafe(F.col("own"))).select(
        "conv_id", (F.col("number") - F.col("start")).alias("position"), "kind", "call_id", "status", "errors", "json"
    )
