"""Rebuild conversations from messages that quote each other, as in mail archives and forums.

Lines that begin with `>` marks quote an earlier message, more marks an older one.  Each line,
paragraph and stretch of one quote level is a passage, so a reply may quote any part of a message; a
passage's hash ignores case, spacing and the marks.  Lines are also hashed together with the quote next to
them, which tells the holders of a frequent sentence apart.

The latest earlier message that has a quoted passage as its own words is a candidate.  A candidate's
own words and quotes are held against the reply's quotes from that level down, and the one with most
words in common is the parent.  Where the message quoted directly is missing, that is an older one.
Following parents gives each message its thread and its depth in it, and what remains of its text
are its own words.
"""

from __future__ import annotations

import re
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from parcelforge.llm.frames import stored

_MARKS = re.compile(r"\s*((?:>\s?)*)")
# The lowest bits of a passage's hash hold its number of words, up to this many.
MOST_WORDS = 63


def stretches(text: str | None) -> list[tuple[int, list[list[str]]]]:
    """(quote level, paragraphs as lists of lines without marks) of each run of lines with one level."""
    out: list[tuple[int, list[list[str]]]] = []
    ended = False
    for line in (text or "").split("\n"):
        marks = _MARKS.match(line)
        level, rest = marks.group(1).count(">"), line[marks.end():] if marks.group(1) else line
        if not rest.strip():
            ended = True
            continue
        if not out or out[-1][0] != level:
            out.append((level, [[]]))
        elif ended:
            out[-1][1].append([])
        out[-1][1][-1].append(rest)
        ended = False
    return out


def passage_hash(words: str) -> int:
    """Hash of lower-cased words between single spaces, and their number."""
    digest = blake2b(words.encode("utf-8", "replace"), digest_size=8).digest()
    return int.from_bytes(digest, "little", signed=True) & ~MOST_WORDS | min(MOST_WORDS, words.count(" ") + 1)


def passage_hashes(cut: list[tuple[int, list[list[str]]]]) -> list[list[int]]:
    """The hashes of all passages of each quote level, from the message's own words on."""
    found: list[set[int]] = [set() for _ in range(max((level for level, _ in cut), default=0) + 1)]
    before, above = [], -1
    for level, paragraphs in cut:
        levelled = [[" ".join(line.lower().split()) for line in p] for p in paragraphs]
        own = [passage_hash(line) for p in levelled for line in p]
        joined = [" ".join(p) for p in levelled]
        found[level].update(own, map(passage_hash, {*joined, " ".join(joined)}))
        # Either side of a border between a text and its quote may be shortened, up to the line at the border.
        if before and abs(above - level) == 1:
            found[min(above, level)].update(passage_hash(f"{a} {b}") for a, b in {
                *((a, own[0]) for a in before), *((before[-1], b) for b in own)})
        before, above = own, level
    return [sorted(f) for f in found]


def parse(texts: pa.Array) -> pa.Array:
    """A message's own words and the hashes of its passages by quote level."""
    rows = [stretches(t.as_py()) for t in texts]
    own = ["\n".join(line for level, paragraphs in row if not level for p in paragraphs for line in p) for row in rows]
    return pa.StructArray.from_arrays(
        [pa.array(own, pa.string()), pa.array(map(passage_hashes, rows), pa.list_(pa.list_(pa.int64())))],
        names=["text", "passages"])


def latest_holders(cut: DataFrame) -> DataFrame:
    """(`message_id`, `level`, `holder`) with the latest earlier message that wrote a passage quoted at `level`.

    All passages are sorted by hash and time and cut into even ranges, so a sentence that many people
    wrote or quoted is spread over tasks; each range begins with the last holder of those before it.
    """
    passages = cut.select("message_id", "sent", F.posexplode("passages").alias("level", "hashes")).select(
        "message_id", "sent", "level", F.explode("hashes").alias("hash"))
    order = ["hash", "sent", "message_id"]
    ranged = stored(passages.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "passages")
    ranged = ranged.withColumn("holder", F.when(F.col("level") == 0, F.struct(*order)))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    carried = ranged.groupBy("range").agg(F.max("holder").alias("last")).select(
        "range", F.max("last").over(earlier).alias("carried"))
    # Quotes come before own words, so that no message is its own holder.
    within = Window.partitionBy("range").orderBy(*order, F.desc("level")).rowsBetween(Window.unboundedPreceding, -1)
    held = ranged.withColumn("before", F.last("holder", ignorenulls=True).over(within)).where("level > 0").join(
        F.broadcast(carried), "range").withColumn("holder", F.coalesce("before", "carried"))
    return held.where("holder.hash = hash").select("message_id", "level", F.col("holder.message_id").alias("holder")).distinct()


def words_in_common(reply: str, level: str, holder: str) -> Column:
    """Words of the passages that a reply quotes from `level` down and the holder has from its own words down."""
    pairs = F.zip_with(F.slice(reply, F.col(level) + 1, F.size(holder)), F.slice(holder, 1, F.size(reply) - F.col(level)),
                       F.array_intersect)
    return F.aggregate(F.flatten(pairs), F.lit(0).cast("bigint"), lambda n, h: n + h.bitwiseAND(F.lit(MOST_WORDS)))


def link_quotations(messages: DataFrame, id_col: str, order_col: str, text_col: str = "text") -> DataFrame:
    """(`message_id`, `parent_id`, `thread_id`, `depth`, `text`) for each message.

    `id_col` is unique; messages without an id are left out.  A parent is earlier in `order_col`, then by
    id, so threads have no cycles.  A message that quotes nothing known starts a thread of its own
    with depth 0.  Ordering a thread by depth and id puts every reply after what it answers.
    """
    parsed = F.arrow_udf(parse, "struct<text: string, passages: array<array<bigint>>>")
    cut = stored(messages.where(F.col(f"`{id_col}`").isNotNull()).select(
        F.col(f"`{id_col}`").alias("message_id"), F.col(f"`{order_col}`").alias("sent"),
        parsed(F.col(f"`{text_col}`")).alias("parts")).select("message_id", "sent", "parts.*"), "messages")
    replies = cut.select("message_id", F.col("passages").alias("quoted"))
    holders = cut.select(F.col("message_id").alias("holder"), F.col("sent").alias("held"), F.col("passages").alias("written"))
    parents = stored(latest_holders(cut).join(holders, "holder").join(replies, "message_id").select(
        "message_id", F.struct(words_in_common("quoted", "level", "written").alias("words"), (-F.col("level")).alias("near"),
                               "held", "holder").alias("found")).groupBy("message_id").agg(
        F.max("found").alias("found")).select("message_id", F.col("found.holder").alias("parent_id")), "parents")

    # Pointer jumping: each pass doubles the distance to the known ancestor.
    steps = stored(parents.select("message_id", F.col("parent_id").alias("ancestor"), F.lit(1).alias("depth")), "ancestors")
    while True:
        further = steps.select(F.col("message_id").alias("ancestor"), F.col("ancestor").alias("next"),
                               F.col("depth").alias("more"))
        new = stored(steps.join(further, "ancestor", "left").select(
            "message_id", F.coalesce("next", "ancestor").alias("ancestor"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"), F.col("next").isNotNull().alias("moved")),
            "ancestors")
        steps = new.drop("moved")
        if not new.where("moved").limit(1).count():
            break
    return cut.select("message_id", "text").join(parents, "message_id", "left").join(steps, "message_id", "left").select(
        "message_id", "parent_id", F.coalesce("ancestor", "message_id").alias("thread_id"),
        F.coalesce("depth", F.lit(0)).alias("depth"), "text")
