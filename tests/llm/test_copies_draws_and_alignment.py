"""Exact copies, the resampling draw and the token alignment against plain versions.

All texts are made up for the tests; some rows are deliberately null, repeated or empty.
"""

import math
import os
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
import sentencepiece
from tokenizers import Tokenizer

from parcelforge.llm.digest_runs import exact_duplicates
from parcelforge.llm.target_resampling import resample
from parcelforge.llm.token_alignment import align_tokens, linked
from tests.conftest import rows

# Extra columns carry names that the operators use themselves.
SCHEMA = "doc_id long, text string, id string, row string, score string, digest string, chunk string, rank int"
WORDS = "the cat sat on a mat with nine old hats while rain fell over grey hills and Zoë slept 42 hours".split()


def _docs(spark, texts, parts=5):
    extra = ("x",) * 5 + (1,)
    return spark.createDataFrame([(i, t, *extra) for i, t in texts], SCHEMA).repartition(parts)


def _texts(n=300):
    made = [" ".join(WORDS[(i * i + k * (i % 7 + 1)) % len(WORDS)] for k in range(i % 41)) for i in range(n)]
    return [(i * 3 - 50, t.upper() if i % 2 else t) for i, t in enumerate(made)] + \
        [(5000 + i, "A very common text") for i in range(200)] + \
        [(7000, None), (7001, ""), (7002, "É"), (7003, "é"), (None, "a very COMMON text"), (None, "alone"), (7000, None),
         (7004, "word " * 30_000), (7005, "<|endoftext|> and  two spaces"), (7006, "<|endoftext|> is text here")]


def _lower(text):
    return (text or "").encode().lower()


@pytest.mark.parametrize("keep, best", [("largest", max), ("smallest", min)])
def test_exact_duplicates(spark, keep, best):
    texts, groups = _texts(), defaultdict(list)
    for doc_id, text in texts:
        groups[sha256(_lower(text)).hexdigest()].append(doc_id)
    got = exact_duplicates(_docs(spark, texts), keep=keep).collect()
    want = []
    for digest, ids in groups.items():
        known = [i for i in ids if i is not None]
        want += [(i, best(known) if known else None, len(ids), digest) for i in ids]
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == Counter(want)
    kept = [r for r in got if r.kept]
    assert sorted(r.text_sha256 for r in kept) == sorted(groups)
    assert all(r.doc_id == r.keep_id for r in kept)


def _draw(texts, target, percent):
    word = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    buckets = [[crc32(w) % 10_000 for w in word.findall(_lower(t))] for _, t in texts]
    source = Counter(b for found in buckets for b in found)
    wanted = Counter(crc32(w) % 10_000 for t in target for w in word.findall(_lower(t)))
    all_source, all_target = source.total(), wanted.total()
    out = []
    for (doc_id, _), found in zip(texts, buckets):
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (all_source + 10_000)
                                                / ((source[b] + 1) * (all_target + 10_000)))) for b in found)
        h = int(sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32)))))
    able = sorted((r for r in out if r[1] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = able[:percent * len(able) // 100]
    return Counter((*r, k + 1) for k, r in enumerate(drawn)) + Counter((*r, None) for r in out) - Counter(
        (*r, None) for r in drawn)


@pytest.mark.parametrize("percent", [0, 1, 10, 57, 100])
def test_resampling_draw(spark, percent):
    texts = _texts()
    texts += texts[30:60]  # repeated rows tie in score and id
    target = ["old hats and grey hills", None, "", "hats", "RAIN rain"]
    got = resample(_docs(spark, texts), spark.createDataFrame([(t,) for t in target], "text string"), percent=percent)
    assert Counter(map(tuple, got.collect())) == _draw(texts, target, percent)


def _aligned(texts, first, second):
    """Each character's two tokens, taken from the tokenizers' own offsets; ASCII texts only."""
    held, out = [], []
    for text in texts:
        a, b = first.encode(f" {text}", add_special_tokens=False), second.encode(text)
        pieces = [second.id_to_piece(i).replace("▁", " ") for i in b]
        if not text or "".join(pieces) != f" {text}":
            held.append((set(), []))
            out.append((0, 0, 0, 0))
            continue
        of_a = [k for k, (start, end) in enumerate(a.offsets) for _ in range(start, end)]
        of_b = [k for k, piece in enumerate(pieces) for _ in piece]
        links = sorted(set(zip(of_a, of_b)))
        cuts = [p for p in range(1, len(of_a)) if of_a[p] != of_a[p - 1] and of_b[p] != of_b[p - 1]]
        ids = [(a.ids[i], b[j]) for i, j in links]
        held.append((set(ids), ids))
        out.append((len(a.ids), len(b), len(cuts) + 1, len(links)))
    counts = Counter(p for pairs, _ in held for p in pairs)
    top = defaultdict(int)
    for (a, _), n in counts.items():
        top[a] = max(top[a], n)
    return [(*figures, sum(counts[p] == top[p[0]] for p in ids), sum(counts[p] for p in ids))
            for figures, (_, ids) in zip(out, held)]


def _files():
    home = os.environ["TOKENIZER_DIR"]
    return f"{home}/byte_bpe_50k.json", f"{home}/piece_bpe_32k.model"


def test_token_alignment(spark, monkeypatch):
    monkeypatch.setattr("parcelforge.llm.token_alignment.CHUNK_PAIRS", 500)
    texts = [(i, t and t.replace("ë", "e").replace("Ë", "E")) for i, t in _texts() if t not in ("É", "é")]
    byte_level, pieces = _files()
    first = Tokenizer.from_file(byte_level)
    first.encode_special_tokens = True
    want = _aligned([t or "" for _, t in texts], first, sentencepiece.SentencePieceProcessor(model_file=pieces))
    got = align_tokens(_docs(spark, texts), byte_level, pieces).collect()
    assert Counter((r.doc_id, *r[1:7]) for r in got) == Counter((i, *w) for (i, _), w in zip(texts, want))
    assert all((r.groups_sha256 == "") == (r.n_a == 0) for r in got)


def test_groups_are_named_by_their_ids(spark):
    byte_level, pieces = _files()
    got = align_tokens(_docs(spark, [(1, "the")]), byte_level, pieces).first()
    ids = Tokenizer.from_file(byte_level).encode(" the").ids, sentencepiece.SentencePieceProcessor(model_file=pieces).encode("the")
    assert got.groups_sha256 == sha256(f"{ids[0][0]}|{ids[1][0]}".encode()).hexdigest() and got.n_groups == 1


def test_links_inside_a_group():
    assert linked([3, 6, 8], [2, 6, 7, 8]) == ([(2, 2), (3, 4)], [0, 0, 1, 2, 2], [0, 1, 1, 2, 3])


def test_empty_tables(spark):
    none = _docs(spark, []).limit(0)
    assert rows(exact_duplicates(none)) == rows(resample(none, none)) == rows(align_tokens(none, *_files())) == []
