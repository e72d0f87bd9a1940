"""Token counts of whole texts without moving a single pre-token between machines.

A tokenizer cuts a text into pre-tokens and encodes each on its own, so a text's count is the sum
of its pre-tokens' lengths.  Lengths come from two tiers: a hash table of frequent pre-tokens,
bounded by `table_size` and broadcast, then a cache in each Python worker, filled by encoding what
is missing.  The table decides only the speed: any table gives the same counts.

Texts with a special token's string, or with characters whose class differs between Unicode
versions, are encoded whole by the library.  Null text counts as empty.
"""

from __future__ import annotations

import os
from collections import Counter

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelforge.llm.frames import add_fields, read_table, text_bytes

# How byte-level tokenizers cut a text: contractions, then letters, digits or signs with at most
# one leading space, then white space.
PRE_TOKEN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")

# Scripts whose characters have had the same class in every recent Unicode version.
UNSETTLED = regex.compile(r"[^\u0000-\u052F\u1E00-\u1FFF\u2000-\u2064\u20A0-\u20BA\u2100-\u214F"
                          r"\u3040-\u3096\u30A0-\u30FF\u4E00-\u9FA5\uAC00-\uD7A3]")

CACHE_SIZE = 300_000

# The counts object of this Python worker, kept from batch to batch with its cache.
_worker: dict = {}


class Counts:
    """One worker's tokenizer with its cache of pre-token lengths."""

    def __init__(self, model: str, table: dict[str, int]):
        self.tokenizer = Tokenizer.from_str(model)
        self.specials = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.table, self.cache = table, {}

    def lengths(self, pieces: list[str]) -> list[int]:
        """Token count of each pre-token."""
        return [len(e) for e in self.tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]

    def count(self, text: str) -> int:
        if UNSETTLED.search(text) or any(s in text for s in self.specials):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        pieces = PRE_TOKEN.findall(text)
        known = list(map(self.table.get, pieces))
        if None not in known:
            return sum(known)
        total = sum(filter(None, known))
        rest = [p for p, n in zip(pieces, known) if n is None]
        missing = list({p for p in rest if p not in self.cache})
        if missing:
            if len(self.cache) + len(missing) > CACHE_SIZE:
                self.cache, missing = {}, list(set(rest))
            self.cache.update(zip(missing, self.lengths(missing)))
        return total + sum(map(self.cache.__getitem__, rest))


def frequent_lengths(df: DataFrame, model: str, text_col: str, table_size: int,
                     table_docs: int) -> dict[str, int]:
    """Lengths of the pre-tokens most frequent in about `table_docs` documents."""
    share = min(1.0, table_docs / max(1, df.count()))
    sampled = (df.select(F.substring(F.col(f"`{text_col}`"), 1, 20_000).alias("text"))
               .where("text IS NOT NULL").sample(share, seed=7).limit(2 * table_docs))

    def top(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        seen: Counter = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                seen.update(PRE_TOKEN.findall(text))
        pieces = [p for p, _ in seen.most_common(table_size)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(pieces, pa.string()), pa.array(Counts(model, {}).lengths(pieces), pa.int32())],
            names=["piece", "length"])

    rows = sampled.coalesce(1).mapInArrow(top, "piece string, length int").toArrow()
    return dict(zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()))


def add_token_counts(df: DataFrame, tokenizer_file: str, text_col: str = "text", limit: int = 512,
                     table_size: int = 50_000, table_docs: int = 2_000) -> DataFrame:
    """Add `n_bytes`, `n_tokens` (no begin, end or padding tokens) and `over_limit`.

    `tokenizer_file` is a byte-level `tokenizers` JSON file that Spark's driver can read; its content is
    shipped to the workers.  Input columns with the names of the new ones are replaced.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        model = file.read()
    sc = df.sparkSession.sparkContext
    shipped = sc.broadcast((model, frequent_lengths(df, model, text_col, table_size, table_docs)))

    @F.arrow_udf("bigint")
    def tokens(texts: pa.Array) -> pa.Array:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task has one core
        if _worker.get("for") is not shipped.value:
            _worker.update({"for": shipped.value, "counts": Counts(*shipped.value)})
        counts = _worker["counts"]
        return pa.array([counts.count((t.as_py() or b"").decode("utf-8", "replace")) for t in texts],
                        pa.int64())

    size = F.coalesce(F.octet_length(F.col(f"`{text_col}`")), F.lit(0)).cast("bigint")
    df = add_fields(df, F.struct(size.alias("n_bytes"), tokens(text_bytes(text_col)).alias("n_tokens")),
                    ["n_bytes", "n_tokens"])
    return df.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of every document; `TOKENIZER_DIR` names the folder with the tokenizer."""
    return add_token_counts(read_table(spark, folder, "documents").select("doc_id", "text"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).select(
        "doc_id", "n_bytes", "n_tokens", "over_limit")
