"""Conversations rebuilt from messages that quote each other.

Quoted lines start with one `>` for each level. The lowest quoted passages of a
message that are known tell what it replies to: normalised and hashed, they are looked
up among the passages that earlier messages of the thread wrote themselves. A walk
through the replies then puts each message after its original, and the quotes can go.
"""

from __future__ import annotations

import re

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tokodata.sources.publish import RunWriter

MARKS = re.compile(r"^(?:[ \t]*>)+[ \t]?")
BLANK = re.compile(r"\W+")


def passages(text: str | None) -> list[tuple[int, str]]:
    """(quote level, passage) of neighbouring lines of one level, in order.
    Blank lines end a passage."""
    found: list[tuple[int, list[str]]] = []
    blank = True
    for line in (text or "").split("\n"):
        marks = MARKS.match(line)
        level = marks[0].count(">") if marks else 0
        rest = line[marks.end() :] if marks else line
        if not rest.strip():
            blank = True
            continue
        if blank or found[-1][0] != level:
            found.append((level, []))
        found[-1][1].append(rest)
        blank = False
    return [(level, "\n".join(lines)) for level, lines in found]


def passage_hash(passage: str) -> int:
    """Equal for passages that differ in case, punctuation or line breaks only."""
    normal = BLANK.sub(" ", passage.lower()).strip() or passage.strip()
    return xxhash.xxh64_intdigest(normal) - 2**63


def _latest_before(asked: DataFrame, written: DataFrame, writer: RunWriter) -> DataFrame:
    """`asked` (thread, key, message, level) with `original`, the latest message of
    `written` (thread, key, message) with that key that was sent before.

    Both are sorted together and cut into slices, so a key that a thread repeats
    throughout is not left to one task; each slice hands its last message on.
    """
    # At equal times questions come first, as a message sent at the same time is not earlier.
    both = asked.withColumn("writes", F.lit(False)).unionByName(
        written.withColumns({"writes": F.lit(True), "level": F.lit(0)})
    ).withColumn("sent", F.col("message.sent"))
    order = ["sent", "writes", "message", "level"]
    sliced = writer.stage("slices", both.repartitionByRange("thread", "key", *order).withColumn("slice", F.spark_partition_id()))
    wrote = F.when(F.col("writes"), F.col("message"))
    slices = Window.partitionBy("thread", "key").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    handed = sliced.groupBy("thread", "key", "slice").agg(F.max(wrote).alias("last")).withColumn("before", F.max("last").over(slices))
    inside = Window.partitionBy("thread", "key", "slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return sliced.withColumn("near", F.max(wrote).over(inside)).where("NOT writes").join(
        handed.where("before IS NOT NULL").drop("last"), ["thread", "key", "slice"], "left"
    ).select("thread", "message", "level", F.coalesce("near", "before").alias("original")).where("original IS NOT NULL")


def _originals(nodes: DataFrame, writer: RunWriter) -> DataFrame:
    """For each of `nodes` (thread, message, wrote, quotes) that quotes an earlier one, `up`: that message.

    Messages that have the same repeated passages of their thread are equally good
    originals for these, so only the latest of them before the quote is compared.
    Passages written once lead to their message directly.
    """
    wrote = nodes.select("thread", "message", F.explode("wrote").alias("passage"))
    once = wrote.groupBy("thread", "passage").agg(F.count("*").alias("n"), F.min("message").alias("message"))
    single = once.where("n = 1").select("thread", "passage", F.col("passage").alias("key"), "message")
    shared = wrote.join(once.where("n > 1").select("thread", "passage"), ["thread", "passage"]).groupBy("thread", "message").agg(
        F.sort_array(F.collect_set("passage")).alias("passages")
    ).select("thread", "message", "passages", F.xxhash64("passages").alias("key"))
    written = writer.stage("written", single.select("thread", "message", "key", F.array("passage").alias("passages")).unionByName(shared))
    keys = written.groupBy("thread", "key").agg(F.first("passages").alias("passages")).select(
        "thread", "key", F.explode("passages").alias("passage")
    )
    quoted = nodes.select("thread", "message", F.inline("quotes"))
    asked = quoted.join(keys, ["thread", "passage"]).select("thread", "key", "message", "level").distinct()
    found = _latest_before(asked, written.select("thread", "key", "message"), writer).distinct()
    compared = found.join(nodes.select("thread", "message", "quotes"), ["thread", "message"]).join(
        nodes.select("thread", F.col("message").alias("original"), "wrote"), ["thread", "original"]
    )
    n = F.size(F.filter("quotes", lambda q: (q["level"] == F.col("level")) & F.array_contains("wrote", q["passage"])))
    return compared.groupBy("thread", "message").agg(
        F.max(F.struct((-F.col("level")).alias("nearest"), n.alias("n"), "original")).alias("most")
    ).select("thread", "message", F.col("most.original").alias("up"))


def _tour(replies: DataFrame, writer: RunWriter) -> DataFrame:
    """The steps of a walk through each conversation of `replies` (thread, message, up),
    from its first message down to every reply in turn and back up.

    Each message is entered once and left once. A step leads `at` one such event `to` the
    next; `entered` and `depth` are what it adds to the messages entered and to the depth,
    and `open` says that another step follows. The walk ends where the first message is left.
    """
    def event(message: str, left: bool) -> Column:
        return F.when(F.col(message).isNotNull(), F.struct(F.col(message).alias("message"), F.lit(left).alias("left")))

    # The next reply to the same message is found in slices, so many replies to one are not left to one task.
    sliced = writer.stage("siblings", replies.repartitionByRange("thread", "up", "message").withColumn("slice", F.spark_partition_id()))
    slices = sliced.groupBy("thread", "up", "slice").agg(F.min("message").alias("first"))
    later = slices.withColumn("later", F.lead("first").over(Window.partitionBy("thread", "up").orderBy("slice"))).drop("first")
    near = F.lead("message").over(Window.partitionBy("thread", "up", "slice").orderBy("message"))
    answers = writer.stage("answers", sliced.withColumn("near", near).join(later, ["thread", "up", "slice"]).select(
        "thread", "message", "up", F.coalesce("near", "later").alias("next")
    ))
    answered = answers.groupBy("thread", F.col("up").alias("message")).agg(F.min("message").alias("first"))
    nodes = writer.stage("tree", answers.join(answered, ["thread", "message"], "full"))

    enter = nodes.select(
        "thread", event("message", False).alias("at"), F.coalesce(event("first", False), event("message", True)).alias("to"),
        F.lit(1).alias("entered"), F.lit(1).alias("depth"), F.lit(True).alias("open"),
    )
    leave = answers.where("next IS NOT NULL").select("thread", "message", event("next", False).alias("to"), F.lit(True).alias("open"))
    back = answers.where("next IS NULL").join(
        nodes.select("thread", F.col("message").alias("up"), F.col("up").isNotNull().alias("open")), ["thread", "up"]
    ).select("thread", "message", event("up", True).alias("to"), "open")
    return enter.unionByName(leave.unionByName(back).select(
        "thread", event("message", True).alias("at"), "to", F.lit(0).alias("entered"), F.lit(-1).alias("depth"), "open"
    ))


def _placed(replies: DataFrame, writer: RunWriter) -> DataFrame:
    """(thread, message, start, position, depth) of all messages that reply or are replied to."""
    # Each pass doubles the steps known towards the end of the walk, for those events that
    # have not reached it.
    steps, turn = writer.stage("steps-0", _tour(replies, writer)), 0
    arrived = steps.where("NOT open")
    while not steps.where("open").isEmpty():
        turn += 1
        ahead = arrived.union(steps.where("open")).select(
            "thread", F.col("at").alias("to"), F.col("to").alias("further"), F.col("entered").alias("more"),
            F.col("depth").alias("deeper"), F.col("open").alias("on"),
        )
        steps = writer.stage(f"steps-{turn}", steps.where("open").drop("open").join(ahead, ["thread", "to"]).select(
            "thread", "at", F.col("further").alias("to"), (F.col("entered") + F.col("more")).alias("entered"),
            (F.col("depth") + F.col("deeper")).alias("depth"), F.col("on").alias("open"),
        ))
        arrived = arrived.union(steps.where("NOT open"))
    # What is still to be entered from a message on tells its place.
    entries = writer.stage("entries", arrived.where("NOT at.left").select(
        "thread", F.col("at.message").alias("message"), F.col("to.message").alias("start"), "entered", (1 - F.col("depth")).alias("depth")
    ))
    whole = entries.where("message = start").select("thread", "start", F.col("entered").alias("size"))
    return entries.join(whole, ["thread", "start"]).select(
        "thread", "message", "start", (F.col("size") - F.col("entered")).alias("position"), "depth"
    )


def link_quotes(
    messages: DataFrame, writer: RunWriter, thread: str, message: str, sent: str, text: str = "text",
) -> DataFrame:
    """`messages` with `reply_to`, `conversation`, `position`, `depth` and a `text` without quotes.

    `reply_to` is the earlier message of the thread whose own passages are quoted
    most at the first level; between equals the latest. Where no message wrote what
    the first level quotes, the next level counts, and so on. `conversation` is the message
    that replies lead back to, `depth` how many there are on the way, and `position` the
    place in the conversation, from 0: each message is followed by the replies to it, the
    earliest first and each with its own replies. `message` names messages of a thread,
    `sent` gives their order in it; a name sent twice is two messages. Rows with a
    NULL in one of these three, or without text, reply to nothing; a message that neither
    replies nor is replied to is its own conversation. Quotes of unknown texts are removed too.
    """

    @F.pandas_udf("own string, wrote array<long>, quotes array<struct<level: int, passage: long>>")
    def parse(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for value in texts:
            found = passages(value)
            own = [p for level, p in found if level == 0]
            quoted = [{"level": level, "passage": passage_hash(p)} for level, p in found if level > 0]
            rows.append((None if value is None else "\n\n".join(own), [passage_hash(p) for p in own], quoted))
        return pd.DataFrame(rows, columns=["own", "wrote", "quotes"])

    parsed = writer.stage("parsed", messages.drop("reply_to", "conversation", "position", "depth").withColumn("_parsed", parse(text)))
    # A message is known by its time and name, so replies always lead back in time.
    node = F.struct(F.col(sent).alias("sent"), F.col(message).alias("name")).alias("message")
    nodes = writer.stage("nodes", parsed.where(
        F.col(thread).isNotNull() & F.col(message).isNotNull() & F.col(sent).isNotNull()
    ).groupBy(F.col(thread).alias("thread"), node).agg(
        F.array_distinct(F.flatten(F.collect_set("_parsed.wrote"))).alias("wrote"),
        F.array_distinct(F.flatten(F.collect_set("_parsed.quotes"))).alias("quotes"),
    ))
    replies = writer.stage("replies", _originals(nodes, writer))

    known = _placed(replies, writer).join(replies, ["thread", "message"], "left").select(
        F.col("thread").alias("_thread"), F.col("message.name").alias("_message"), F.col("message.sent").alias("_sent"),
        F.col("up.name").alias("reply_to"), F.col("start.name").alias("conversation"), "position", "depth",
    )
    same = (parsed[thread] == known._thread) & (parsed[message] == known._message) & (parsed[sent] == known._sent)
    columns = [F.col("_parsed.own").alias(text) if c == text else F.col(c) for c in parsed.columns if c != "_parsed"]
    return parsed.join(known, same, "left").select(
        *columns, "reply_to", F.coalesce("conversation", message).alias("conversation"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("position", "depth")],
    )
