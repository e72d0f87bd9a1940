"""Find benchmark items that leaked into documents, word for word or with a few edits.

An item may differ from its copy by a share of its length.  Cut into one piece more than that
number of edits, at least one piece must survive unchanged (the pigeonhole principle).  One
automaton finds all pieces in a text; around each hit the whole item is checked with Myers'
bit-parallel edit distance.  Case, punctuation and spacing are levelled first, in any script.
"""

from __future__ import annotations

import re
from unicodedata import category, normalize

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelforge.llm.frames import read_table, text_bytes

ERROR_SHARE = 0.05
# Shorter items, such as "Yes.", are ordinary language and no sign of a leak.
LEAST_CHARACTERS = 20
# Items are collected and broadcast in blocks of about this many bytes; each block is one pass.
BLOCK_BYTES = 20_000_000

_ASCII = bytes(c if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))
# Soft hyphens, joiners, direction marks and variation selectors stand inside words and are not seen.
_UNSEEN = re.compile("[\u00AD\u200B-\u200F\u202A-\u202E\u2060-\u2064\uFE00-\uFE0F\uFEFF]+")
# Capitals leave out the Greek accent, and Turkish has a dotted capital I and a dotless small one.
_CAPITALS = dict(zip("άέήίόύώΐΰı\u0307", [*"αεηιουωϊϋi", ""]))
_CAPITAL = re.compile(f"[{''.join(_CAPITALS)}]")
# Vowel signs and other marks belong to their word, although \w leaves them out.
_BREAKS = re.compile(f"[^\\w{''.join(c for c in map(chr, range(0x300, 0x1F000)) if category(c)[0] == 'M')} ]+")


def level(text: bytes | None) -> str:
    """Case-folded words between single spaces."""
    words = (text or b"").lower().translate(_ASCII).decode("utf-8", "replace")
    if not words.isascii():
        words = normalize("NFKC", _BREAKS.sub(" ", _UNSEEN.sub("", words)))
        words = _CAPITAL.sub(lambda c: _CAPITALS[c[0]], normalize("NFKC", words.casefold()))
    return f" {' '.join(words.split())} "


def edit_distance(item: str, text: str, most: int) -> int | None:
    """Fewest edits that turn `item` into some stretch of `text`, or None if over `most`."""
    if item in text:
        return 0
    size = len(item)
    masks: dict[str, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, last = (1 << size) - 1, 1 << (size - 1)
    plus, minus, distance, best = full, 0, size, size
    for c in text:
        equal = masks.get(c, 0)
        diagonal = (((equal & plus) + plus) ^ plus) | equal | minus
        up, down = minus | ~(diagonal | plus) & full, plus & diagonal
        distance += bool(up & last) - bool(down & last)
        best = min(best, distance)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(diagonal | up) & full, up & diagonal
    return best if best <= most else None


class Items:
    """An automaton over the pieces of all items."""

    def __init__(self, rows: list[tuple[int, bytes]], error_share: float):
        self.items = [(i, t, int(error_share * len(t))) for i, t in ((i, level(t)) for i, t in rows)
                      if len(t.strip()) >= LEAST_CHARACTERS]
        places: dict[str, list[tuple[int, int]]] = {}
        for k, (_, text, edits) in enumerate(self.items):
            cuts = [len(text) * j // (edits + 1) for j in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:]):
                places.setdefault(text[start:end], []).append((k, start))
        self.automaton = ahocorasick.Automaton()
        for piece, found in places.items():
            self.automaton.add_word(piece, (len(piece), found))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int]]:
        """(item id, edits) of every item found in the levelled `text`."""
        starts: dict[int, set[int]] = {}
        for end, (size, places) in self.automaton.iter(text):
            for k, offset in places:
                starts.setdefault(k, set()).add(end - size + 1 - offset)
        out = []
        for k, found in starts.items():
            item_id, item, edits = self.items[k]
            best, ordered = None, sorted(found)
            begin = previous = ordered[0]
            for start in [*ordered[1:], None]:  # neighbouring starts share one stretch of text
                if start is None or start - previous > len(item):
                    stretch = text[max(0, begin - edits):previous + len(item) + edits]
                    distance = edit_distance(item, stretch, edits)
                    if distance is not None and (best is None or distance < best):
                        best = distance
                    begin = start
                previous = start
            if best is not None:
                out.append((item_id, best))
        return out


def leaked_items(df: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text",
                 error_share: float = ERROR_SHARE) -> DataFrame:
    """(`id_col`, `item_col`, `edits`) for each row of `df` and each item found in its text.

    Null or wordless texts match nothing, nor do items under LEAST_CHARACTERS once levelled.  Repeated rows give repeated results.
    """
    items = benchmark.select(F.col(f"`{item_col}`").cast("bigint").alias("item"),
                             text_bytes(item_text_col).alias("item_text")).where("item_text IS NOT NULL").distinct()
    total = items.agg(F.sum(F.octet_length("item_text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    docs = df.select(F.col(f"`{id_col}`").alias("row_id"), text_bytes(text_col).alias("text"))
    parts = []
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_text"), F.lit(blocks)) == block).orderBy("item", "item_text").collect()
        if rows or not parts:
            parts.append(_search(docs, [(r[0], bytes(r[1])) for r in rows], error_share))
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.select(F.col("row_id").alias(id_col), F.col("item").alias(item_col), "edits")


def _search(docs: DataFrame, rows: list[tuple[int, bytes]], error_share: float) -> DataFrame:
    shipped = docs.sparkSession.sparkContext.broadcast(rows)
    fields = pa.list_(pa.struct([("item", pa.int64()), ("edits", pa.int32())]))
    kept: dict = {}

    @F.arrow_udf("array<struct<item: bigint, edits: int>>")
    def search(texts: pa.Array) -> pa.Array:
        if "items" not in kept:
            kept["items"] = Items(shipped.value, error_share)
        if not kept["items"].items:
            return pa.array([[]] * len(texts), fields)
        return pa.array([[{"item": i, "edits": e} for i, e in kept["items"].find(level(t.as_py()))]
                         for t in texts], fields)

    return docs.select("row_id", F.explode(search("text")).alias("hit")).select("row_id", "hit.item", "hit.edits")


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in every document."""
    return leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
