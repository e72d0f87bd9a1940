"""Quality rules from compression: text that packs too well or hardly at all is rejected.

Zstandard ratios (bytes before / bytes after) are taken over the whole document and over fixed
chunks.  The accepted band depends on the length, because short texts always pack badly and long
ones better.  Repetitive text lies above its band, random characters (keys, encoded files) below.

Counts that need no compression come along: word characters, markup symbols, repeated lines and
words in repeated three-word windows.  Null text has no words; all counts are 0 and it is rejected.
"""

from __future__ import annotations

import bisect

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelforge.llm.frames import add_fields, read_table, text_bytes

# (bytes from, lowest ratio, highest ratio).  Prose in European languages packs 1.4 to 1.8 times at
# 300 bytes and 2 to 3 times from a few kilobytes on; base64 text packs 1.33 times at any length.
BANDS = ((0, 0.0, 4.0), (256, 1.1, 3.0), (1024, 1.4, 3.5), (4096, 1.45, 4.0), (32768, 1.5, 5.0))

CHUNK_BYTES = 4096
# A document is rejected when more than this share of its chunks lies outside their band.
BAD_CHUNK_SHARE = 0.3
LEVEL = 3

SYMBOLS = b"#*$%&|<>"
_SPACES = b" \t\n\x0b\x0c\r"
_NOT_FIRST_BYTES = bytes(range(0x80, 0xC0))

FIELDS = {"n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(),
          "n_dup_lines": pa.int64(), "n_repeat_words": pa.int64(), "ratio": pa.float64(),
          "bad_chunks": pa.int64(), "n_chunks": pa.int64(), "in_band": pa.bool_()}
_DDL = ("struct<n_words: bigint, word_chars: bigint, n_symbols: bigint, n_dup_lines: bigint, "
        "n_repeat_words: bigint, ratio: double, bad_chunks: bigint, n_chunks: bigint, in_band: boolean>")


def repeated_window_words(words: list[bytes]) -> int:
    """Words inside three-word windows that occur at least twice."""
    n = len(words)
    if n < 4:
        return 0
    last = dict(zip(words, range(n)))
    ids = np.fromiter(map(last.__getitem__, words), np.int64, n)
    pairs = ids[:-1] * n + ids[1:]
    if n > 2_000_000:  # the triple would not fit into 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    keys = pairs[:-1] * n + ids[2:]
    ordered = np.sort(keys)
    repeated = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(repeated):
        return 0
    at = np.searchsorted(repeated, keys)
    hit = repeated[np.minimum(at, len(repeated) - 1)] == keys
    covered = np.zeros(n, bool)
    for shift in range(3):
        covered[shift:shift + n - 2] |= hit
    return int(covered.sum())


def outside_band(size: int, packed: int, bands=BANDS) -> bool:
    """Whether a text of `size` bytes that packs to `packed` bytes lies outside its band."""
    _, low, high = bands[bisect.bisect_right(bands, size, key=lambda b: b[0]) - 1]
    return not low <= size / packed <= high


def chunk_starts(size: int) -> list[int]:
    """Where the chunks of a text of `size` bytes begin; the last one ends with the text."""
    starts = list(range(0, size - CHUNK_BYTES + 1, CHUNK_BYTES))
    return starts + [size - CHUNK_BYTES] if starts and size % CHUNK_BYTES else starts


def measure(text: bytes | None, compressor, bands=BANDS) -> tuple:
    """All `FIELDS` of one text."""
    text = text or b""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    packed = len(compressor.compress(text))
    starts = chunk_starts(len(text))
    bad = sum(outside_band(CHUNK_BYTES, len(compressor.compress(text[i:i + CHUNK_BYTES])), bands)
              for i in starts)
    in_band = not outside_band(len(text), packed, bands) and bad <= BAD_CHUNK_SHARE * len(starts)
    return (len(words), len(text.translate(None, _SPACES + _NOT_FIRST_BYTES)),
            len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_window_words(words), len(text) / packed, bad, len(starts), in_band)


def add_quality(df: DataFrame, text_col: str = "text", bands=BANDS) -> DataFrame:
    """Add the counts, the ratio, `base_failed` (too few or mostly repeated words) and `kept`.

    Every row gets a result of its own; repeated rows stay.  Input columns with the names of the
    new ones are replaced.
    """
    @F.arrow_udf(_DDL)
    def measured(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=LEVEL)
        rows = [measure(t.as_py(), compressor, bands) for t in texts]
        columns = list(zip(*rows)) or [()] * len(FIELDS)
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, FIELDS.values())],
                                          names=list(FIELDS))

    df = add_fields(df, measured(text_bytes(text_col)), list(FIELDS))
    df = df.withColumn("base_failed", (F.col("n_words") < 50)
                       | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    return df.withColumn("kept", ~F.col("base_failed") & F.col("in_band"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document."""
    return add_quality(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "ratio", "bad_chunks", "n_chunks")
