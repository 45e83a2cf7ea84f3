"""Tool-call chains against a plain version, with repeated events, circles and a very long chat."""

import random

from pyspark.sql import functions as F

from unbundler.llm.tool_calls import link_tool_calls

MESSAGES = "conv_id long, turn long, role string, text string, tool_calls array<struct<id string, name string, arguments string, after string>>, tool_call_id string"
TOOLS = "name string, parameters string"


def call(i, after=None):
    return (i, "add", "{}", after)


def linked(spark, messages):
    return link_tool_calls(spark.createDataFrame(messages, MESSAGES), spark.createDataFrame([("add", "{}")], TOOLS))


def test_equal_results_and_a_circle(spark):
    """A chat made up for the test: every event is there once, however often it repeats."""
    answer = (1, 5, "tool", "4", [], "a")
    messages = [
        (1, 1, "assistant", "", [call("a"), call("b", "a"), call("c", "b")], None), (1, 2, "assistant", "", [call("p", "q"), call("q", "p")], None),
        *[answer] * 6, (1, 6, "tool", "5", [], "b"), (1, 6, "tool", "5", [], "b"), *[(1, 7, "assistant", "again", [call("a")], None)] * 3,
    ]
    got = linked(spark, messages).collect()
    # 5 messages, 8 calls, 8 results.
    assert sorted(r.position for r in got) == list(range(5 + 8 + 8))
    kinds = [(r.kind, r.call_id, r.status) for r in got]
    assert kinds.count(("result", "a", "linked")) == 1 and kinds.count(("result", "a", "repeated")) == 5
    assert kinds.count(("call", "a", "linked")) == 1 and kinds.count(("call", "a", "repeated")) == 3
    assert kinds.count(("call", "p", "circular")) == kinds.count(("call", "q", "circular")) == 1


def plain_statuses(messages):
    """Status of every call and result by loops, as a sorted list, and the pairs that must keep their order."""
    calls, results, found, before = {}, {}, [], set()
    for conv, turn, role, text, made, answers in sorted(messages, key=lambda m: (m[0], m[1])):
        for i, _, _, after in made:
            calls.setdefault((conv, i), []).append(after)
        if role == "tool":
            results.setdefault((conv, answers), []).append(text)
    for (conv, i), afters in calls.items():
        at, seen = i, set()
        while at is not None and at not in seen:
            seen.add(at)
            at = calls[conv, at][0] if calls[conv, at][0] is not None and (conv, calls[conv, at][0]) in calls else None
        status = "circular" if at is not None else "linked" if (conv, i) in results else "unanswered"
        found += [("call", conv, i, status)] + [("call", conv, i, "repeated")] * (len(afters) - 1)
        if status != "circular" and (conv, afters[0]) in calls:
            before |= {(conv, kind, afters[0], "call", i) for kind in (["call", "result"] if (conv, afters[0]) in results else ["call"])}
    for (conv, i), texts in results.items():
        known = (conv, i) in calls
        found += [("result", conv, i, "linked" if known else "orphan")] + [("result", conv, i, "repeated" if known else "orphan")] * (len(texts) - 1)
    return sorted(found), before


def test_random_chats_equal_a_plain_version(spark):
    draw = random.Random(3)
    messages = []
    for conv in range(60):
        ids = [f"c{k}" for k in range(draw.randint(1, 7))]
        for turn in range(draw.randint(1, 14)):
            if draw.random() < 0.5:
                # One call a turn, so that the log alone says which call of an id is the first.
                messages.append((conv, turn, "assistant", "", [call(draw.choice(ids), draw.choice([None, *ids]))], None))
            else:
                messages += [(conv, turn, "tool", "same", [], draw.choice(ids))] * draw.choice([1, 1, 2])
    got = linked(spark, messages).collect()
    want, before = plain_statuses(messages)
    assert sorted((r.kind, r.conv_id, r.call_id, r.status) for r in got if r.kind != "message") == want
    place = {(r.conv_id, r.kind, r.call_id): r.position for r in got if r.status in ("linked", "unanswered")}
    assert before and all(place[conv, kind, a] < place[conv, other, b] for conv, kind, a, other, b in before)


def test_a_very_long_chain_and_no_rows(spark):
    n = 3_000
    rows = spark.range(n).select(
        F.lit(1).cast("long").alias("conv_id"), (n - F.col("id")).alias("turn"), F.lit("assistant").alias("role"), F.lit("").alias("text"),
        F.array(F.struct(F.col("id").cast("string").alias("id"), F.lit("add").alias("name"), F.lit("{}").alias("arguments"), (F.col("id") - 1).cast("string").alias("after"))).alias("tool_calls"),
        F.lit(None).cast("string").alias("tool_call_id"),
    )
    tools = spark.createDataFrame([("add", "{}")], TOOLS)
    # The log is in reverse: every call comes before the one whose result it uses.
    order = [r.call_id for r in link_tool_calls(rows, tools).where("kind = 'call'").orderBy("position").collect()]
    assert order == [str(i) for i in range(n)]
    assert link_tool_calls(rows.limit(0), tools).count() == 0
