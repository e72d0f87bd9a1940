"""Align the tokens of two tokenizers over whole texts, and count how often ids meet.

Both tokenizers cover the same bytes, so a text's tokens are lined up by the offsets at which they
end.  A dictionary from end to index on each side, and the sorted intersection of their keys, cut both
id lists into groups that cover equal bytes; within a group every two overlapping tokens are linked.
Words repeat, so each worker aligns a word once and remembers the result.

How many documents hold an id pair is a count over the whole corpus.  Documents are packed into chunks
of bounded size, and only a chunk's distinct pairs are shuffled: they are summed by pair, and each chunk
gets back the totals of its own pairs.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import accumulate

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from parcelforge.llm.frames import read_table, stored

# A chunk is closed once its documents hold this many distinct pairs in all.
CHUNK_PAIRS = 1_000_000
# A worker remembers once to twice this many segments, of up to this many characters.
CACHE_SIZE, CACHED_LENGTH = 250_000, 60

# White space and the word after it, up to the next space or line feed.  Other white space between two
# words, and at a text's end, stays with the word before it.
SEGMENT = re.compile(r"\s*\S+(?:[^\S \n]\s*\S*)*(?:\s+\Z)?|\s+")
# Pieces with a space behind another character, or with a line feed, would cross segments.
ACROSS = re.compile(r"[^▁]▁|\n")

# How byte-level tokenizers cut a text before they merge bytes.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# The character that byte-level vocabularies write for each byte: itself if it prints, else the next
# free character from U+0100 on.
PRINTED = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_OF = {chr(b): b for b in PRINTED} | {
    chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in PRINTED)}

_worker: dict = {}


def byte_level_tokens(tokenizer: Tokenizer) -> list[bytes]:
    """The bytes of every id of a byte-level tokenizer."""
    size = tokenizer.get_vocab_size(with_added_tokens=False)
    return [bytes(BYTE_OF[c] for c in tokenizer.id_to_token(i)) if all(c in BYTE_OF for c in tokenizer.id_to_token(i))
            else tokenizer.id_to_token(i).encode() for i in range(size)]


def byte_level_encoder(model: str, tokenizer: Tokenizer, tokens: list[bytes]) -> Callable[[str], list[int]]:
    """Ids of a text.  Where ids count up in the order of the merges, as usual, they are ranks too, and
    the quicker rank encoder gives the same ids."""
    merges = [m if isinstance(m, str) else " ".join(m) for m in json.loads(model)["model"]["merges"]]
    ranks = {token: i for i, token in enumerate(tokens[:256 + len(merges)])}
    if [tokenizer.token_to_id(m.replace(" ", "")) for m in merges] == list(range(256, 256 + len(merges))):
        return tiktoken.Encoding("ranks", pat_str=PRE_TOKEN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


def piece_tokens(pieces: sentencepiece.SentencePieceProcessor) -> list[bytes]:
    """The bytes of every id of a sentence-piece model with byte fallback."""
    return [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(pieces.id_to_piece(list(range(pieces.vocab_size()))))]


def linked(ends_a: list[int], ends_b: list[int]) -> tuple[list[tuple[int, int]], list[int], list[int]]:
    """(groups, left, right): the token counts at which each group ends, and the linked tokens.

    Tokens are given by the offset after their last byte.  `left[k]` and `right[k]` are the places
    of two tokens with common bytes.
    """
    index_a = dict(zip(ends_a, range(1, len(ends_a) + 1)))
    index_b = dict(zip(ends_b, range(1, len(ends_b) + 1)))
    groups, left, right = [], [], []
    i = j = 0
    for end in sorted(index_a.keys() & index_b.keys()):
        stop_a, stop_b = index_a[end], index_b[end]
        groups.append((stop_a, stop_b))
        while i < stop_a:
            left.append(i)
            right.append(j)
            # Inside a group no two tokens end together, so the one that ends first is done.
            a, b = ends_a[i], ends_b[j]
            i += a <= b
            j += b <= a
    return groups, left, right


def groups_text(ids_a: list[int], ids_b: list[int], groups: list[tuple[int, int]]) -> str:
    """The groups as `a1,a2|b1;a3|b2,b3`, in decimal ids."""
    a, b = list(map(str, ids_a)), list(map(str, ids_b))
    parts, i, j = [], 0, 0
    for stop_a, stop_b in groups:
        parts.append(f"{a[i]}|{b[j]}" if stop_a == i + 1 and stop_b == j + 1
                     else f"{','.join(a[i:stop_a])}|{','.join(b[j:stop_b])}")
        i, j = stop_a, stop_b
    return ";".join(parts)


class Aligner(dict):
    """Both tokenizers of one worker, with the alignment of every text segment it has met.

    A segment is a word with the white space before it.  Both tokenizers end a token where white
    space follows a word, so a text's alignment is that of its segments side by side; a piece model
    that has tokens across such a place gets the whole text as one segment.
    """

    def __init__(self, byte_level: str, pieces: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # one task has one core
        tokenizer = Tokenizer.from_str(byte_level)
        tokenizer.encode_special_tokens = True  # a special token's string in a text is ordinary text
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        self.bytes_a, self.bytes_b = byte_level_tokens(tokenizer), piece_tokens(self.b)
        self.encode_a = byte_level_encoder(byte_level, tokenizer, self.bytes_a)
        self.older: dict = {}  # segments remembered before the present ones
        self.separable = not any(ACROSS.search(p) for p in self.b.id_to_piece(list(range(self.b.vocab_size()))))

    def pieces(self, segment: str) -> list[int]:
        """The piece ids of a segment; the model puts a space before every text it encodes."""
        return self.b.encode(segment[1:]) if segment[0] == " " else self.b.encode(segment)[1:]

    def align(self, segment: str) -> tuple | None:
        """(tokens, tokens, groups, links, groups as text, linked id pairs), or None if a
        tokenizer changed the text."""
        ids_a, ids_b = self.encode_a(segment), self.pieces(segment)
        parts_a, parts_b = [self.bytes_a[i] for i in ids_a], [self.bytes_b[i] for i in ids_b]
        if not b"".join(parts_a) == b"".join(parts_b) == segment.encode():
            return None
        groups, left, right = linked(list(accumulate(map(len, parts_a))), list(accumulate(map(len, parts_b))))
        pairs = array("q", [ids_a[i] << 32 | ids_b[j] for i, j in zip(left, right)])
        return len(ids_a), len(ids_b), len(groups), len(left), groups_text(ids_a, ids_b, groups), pairs.tobytes()

    def __missing__(self, segment: str) -> tuple | None:
        found = self.older.get(segment) or self.align(segment)
        if len(segment) <= CACHED_LENGTH:
            if len(self) >= CACHE_SIZE:
                self.older = dict(self)
                self.clear()
            self[segment] = found
        return found

    def document(self, text: str | None) -> tuple[tuple, np.ndarray, np.ndarray]:
        """The text's figures, its distinct linked id pairs and how often each is linked."""
        whole = f" {text}" if text else ""
        parts = list(map(self.__getitem__, SEGMENT.findall(whole) if self.separable or not whole else [whole]))
        if not parts or None in parts:
            return (0, 0, 0, 0, ""), np.zeros(0, np.int64), np.zeros(0, np.int64)
        *counts, groups, pairs = zip(*parts)
        named = sha256(";".join(groups).encode()).hexdigest()
        return (*map(sum, counts), named), *np.unique(np.frombuffer(b"".join(pairs), np.int64), return_counts=True)


DOCUMENT = "id: bigint, n_a: bigint, n_b: bigint, n_groups: bigint, n_links: bigint, groups_sha256: string, n_pairs: int"
CHUNK = (f"chunk bigint, documents array<struct<{DOCUMENT}>>, places binary, times binary, "
         "pairs array<struct<a: int, b: int, documents: bigint>>")
FIGURES = ["id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_pairs"]


def packed(number: int, rows: list[tuple], pairs: list[np.ndarray], times: list[np.ndarray]) -> pa.RecordBatch:
    """One chunk as a row: its documents, its distinct pairs, and for each document the places of its
    pairs among these."""
    kinds = [pa.int64()] * 5 + [pa.string(), pa.int32()]
    documents = pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=FIGURES)
    known, place, holders = np.unique(np.concatenate(pairs), return_inverse=True, return_counts=True)
    table = pa.StructArray.from_arrays(
        [pa.array((known >> 32).astype(np.int32)), pa.array((known & 0xFFFFFFFF).astype(np.int32)), pa.array(holders)],
        names=["a", "b", "documents"])
    return pa.RecordBatch.from_arrays([
        pa.array([number]), pa.ListArray.from_arrays(pa.array([0, len(documents)], pa.int32()), documents),
        pa.array([place.astype(np.uint32).tobytes()], pa.binary()),
        pa.array([np.concatenate(times).astype(np.uint32).tobytes()], pa.binary()),
        pa.ListArray.from_arrays(pa.array([0, len(table)], pa.int32()), table)],
        names=["chunk", "documents", "places", "times", "pairs"])


def align_tokens(df: DataFrame, byte_level_file: str, piece_file: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Alignment figures of every row of `df`.

    Returns `id_col`, `n_a` and `n_b` (tokens), `n_groups`, `n_links`, `n_best` (links whose pair is
    held by the most documents among all pairs of its first id, ties included), `count_sum` (the sum
    of these document counts over the links) and `groups_sha256`.  Null and empty texts, and texts
    that one tokenizer normalises, have no tokens: zeros and an empty `groups_sha256`.  Repeated rows
    count one by one.  Spark's driver reads both files; their content is shipped to the workers.
    """
    with open(byte_level_file, encoding="utf-8") as first, open(piece_file, "rb") as second:
        shipped = df.sparkSession.sparkContext.broadcast((first.read(), second.read()))

    def align(batches) -> Iterator[pa.RecordBatch]:
        if _worker.get("for") is not shipped.value:
            _worker.update({"for": shipped.value, "aligner": Aligner(*shipped.value)})
        number, rows, pairs, times, held = TaskContext.get().partitionId() << 33, [], [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                figures, own, often = _worker["aligner"].document(text.as_py())
                rows.append((doc_id, *figures, len(own)))
                pairs.append(own)
                times.append(often)
                held += len(own)
                if held >= CHUNK_PAIRS:
                    yield packed(number, rows, pairs, times)
                    number, rows, pairs, times, held = number + 1, [], [], [], 0
        if rows:
            yield packed(number, rows, pairs, times)

    chunks = stored(df.select(F.col(f"`{id_col}`").cast("bigint").alias("id"), F.col(f"`{text_col}`").alias("text"))
                    .mapInArrow(align, CHUNK), "aligned-chunks")
    pairs = chunks.select("chunk", F.posexplode("pairs").alias("place", "pair")).select("chunk", "place", "pair.*")
    totals = pairs.groupBy("a", "b").agg(F.sum("documents").alias("total"))
    highest = totals.groupBy("a").agg(F.max("total").alias("highest"))
    totals = totals.join(highest, "a").select("a", "b", "total", (F.col("total") == F.col("highest")).alias("best"))
    # A chunk's distinct pairs are bounded, and so is the list that goes back to it.
    answers = pairs.join(totals, ["a", "b"]).groupBy("chunk").agg(
        F.sort_array(F.collect_list(F.struct("place", "total", "best"))).alias("answers")) \
        .select("chunk", F.col("answers.total").alias("totals"), F.col("answers.best").alias("best"))

    def sums(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for documents, places, times, totals, best in zip(*batch.columns):
                documents = pa.RecordBatch.from_struct_array(documents.values)
                place, often = (np.frombuffer(x.as_py(), np.uint32) for x in (places, times))
                links = often.astype(np.int64)
                ends = np.cumsum(documents.column("n_pairs").to_numpy())
                for name, value in (("n_best", best), ("count_sum", totals)):
                    known = value.values.to_numpy(zero_copy_only=False).astype(np.int64) if value.is_valid else np.zeros(0, np.int64)
                    running = np.append(0, np.cumsum(links * known[place]))
                    documents = documents.append_column(name, pa.array(running[ends] - running[np.append(0, ends[:-1])]))
                yield documents

    return chunks.select("chunk", "documents", "places", "times").join(answers, "chunk", "left") \
        .drop("chunk").mapInArrow(sums, DOCUMENT.replace(":", "") + ", n_best bigint, count_sum bigint").select(
        F.col("id").alias(id_col), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """Token alignment of every document; `TOKENIZER_DIR` names the folder with both tokenizers."""
    home = os.environ["TOKENIZER_DIR"]
    return align_tokens(read_table(spark, folder, "documents"), os.path.join(home, "byte_bpe_50k.json"),
                        os.path.join(home, "piece_bpe_32k.model"))
