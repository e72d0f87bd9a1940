"""Long texts are learned from and searched as a whole.  All texts are made up for the test."""

import random
import re

import numpy as np

from parcelforge.llm import latent_states, license_scan
from parcelforge.llm.license_rules import rules


def _plain_counts(model, text):
    """Expected counts by one uncut, unscaled-by-chunk recursion over a text."""
    n, states = len(text), latent_states.STATES
    ahead, back, scale = np.zeros((n, states)), np.ones((n, states)), np.zeros(n)
    for t in range(n):
        ahead[t] = (ahead[t - 1] @ model.move if t else model.start) * model.emit[text[t]]
        scale[t] = ahead[t].sum()
        ahead[t] /= scale[t]
    for t in range(n - 2, -1, -1):
        back[t] = model.move @ (model.emit[text[t + 1]] * back[t + 1]) / scale[t + 1]
    emit, move = np.zeros(model.emit.shape), np.zeros((states, states))
    np.add.at(emit, text, ahead * back)
    for t in range(1, n):
        move += np.outer(ahead[t - 1], model.emit[text[t]] * back[t] / scale[t]) * model.move
    return ahead[0] * back[0], move, emit


def test_training_counts_of_long_texts_equal_an_uncut_recursion():
    rng = np.random.default_rng(5)
    model = latent_states.Model.guess(rng.integers(1, 50, 40).astype(float))
    chunk = latent_states.CHUNK
    texts = [rng.integers(0, 40, n) for n in (1_000, 2 * chunk + 1, 2 * chunk, chunk + 1, chunk, 9, 1)]
    expected = [sum(c) for c in zip(*(_plain_counts(model, t) for t in texts))]
    for found, right in zip(model.expected(texts), expected):
        assert np.allclose(found, right, rtol=1e-4, atol=1e-4)


def _plain_labels(text):
    """Labels of the rules by comparing all detections with each other."""
    words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
    line, found = f" {' '.join(words)} ", set()
    for keyword, _, pattern, label, priority, _ in rules():
        if keyword in words:
            for m in re.finditer(f"(?= ({pattern}) )", line):
                first = line[:m.start()].count(" ")
                found.add((first, first + m[1].count(" "), priority, label))
    return sorted((a, b, label) for a, b, p, label in found if not any(
        c <= a and d >= b and (d - c > b - a or q < p) for c, d, q, _ in found))


def test_licences_equal_a_plain_search(spark):
    rnd = random.Random(6)
    parts = ["licensed under", "the", "gnu", "general public license", "gpl v3", "apache license", "version 2 0", "mit", "cc by", "nc",
             "sa 4 0", "released under the terms of", "bsd 3 clause license", "neither the name of the copyright holder nor the names "
             "of its contributors may be used to endorse or promote products", "see", "public domain", "Wort", "é1", "spdx license identifier"]
    texts = [" ".join(rnd.choices(parts, k=rnd.randint(1, 25))) for _ in range(60)]
    rows = license_scan.scan_licenses(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    for r in rows:
        assert [(f["first"], f["last"], f["label"]) for f in r["found"]] == _plain_labels(r["text"]), r["text"]


def test_a_text_with_many_licence_names(spark):
    text = "MIT License, " * 40_000
    row = license_scan.scan_licenses(spark.createDataFrame([(text,)], "text string")).drop("text").first()
    assert (row["n_words"], row["n_base"], row["last_word"], len(row["found"])) == (80_000, 40_000, 79_998, 40_000)
