"""Near copies in large families, against a comparison of all pairs.  All texts are made up for the test."""

import random

import pytest

from parcelforge.llm import shingle_join


def _texts():
    """300 edited copies of one text, of which some are hardly similar, texts that share a passage only,
    copies of a very long text, and texts without an id."""
    rnd = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    base, passage = rnd.choices(words, k=90), rnd.choices(words, k=40)

    def edited(text, edits):
        text = list(text)
        for _ in range(edits):
            text[rnd.randrange(len(text))] = rnd.choice(words)
        return " ".join(text)

    texts = [edited(base, rnd.choice([0, 1, 1, 2, 2, 3, 5, 9])) for _ in range(300)]
    texts += [" ".join(passage + rnd.choices(words, k=rnd.choice([5, 30, 60]))) for _ in range(80)]
    long = rnd.choices(words, k=60_000)
    texts += [edited(long, n) for n in (0, 50, 1_000, 9_000)]
    chain = rnd.choices(words, k=60)
    for _ in range(12):  # each is similar to the next, the ends are not
        chain = chain[4:] + rnd.choices(words, k=4)
        texts.append(" ".join(chain))
    return [(None if i % 29 == 5 else 1_000 - i, t) for i, t in enumerate(texts)]


def _smallest_reachable(rows):
    sets = [set(shingle_join.shingles(t.encode()).tolist()) for _, t in rows]
    label = list(range(len(rows)))

    def root(i):
        while label[i] != i:
            i = label[i]
        return i
    for i in range(len(rows)):
        for j in range(i):
            if 3 * min(len(sets[i]), len(sets[j])) <= 4 * max(len(sets[i]), len(sets[j])) and root(i) != root(j):
                common = len(sets[i] & sets[j])
                if 4 * common >= 3 * (len(sets[i]) + len(sets[j]) - common) and common:
                    label[root(i)] = root(j)
    lowest = {}
    for i, (doc_id, _) in enumerate(rows):
        if doc_id is not None:
            lowest[root(i)] = min(doc_id, lowest.get(root(i), doc_id))
    return sorted((doc_id or 0, len(s), lowest.get(root(i)) or 0) for i, ((doc_id, _), s) in enumerate(zip(rows, sets)))


@pytest.mark.parametrize("part", [16, 300])
def test_no_link_is_lost_in_a_large_family(spark, monkeypatch, part):
    monkeypatch.setattr(shingle_join, "PART", part)
    rows = _texts()
    found = shingle_join.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(6)).collect()
    assert sorted((r.doc_id or 0, r.n_shingles, r.component_id or 0) for r in found) == _smallest_reachable(rows)
