"""Scores read each text whole and nothing besides it.  All texts are made up for the test."""

import base64
import random

import numpy as np
import zstandard

from parcelforge.llm import byte_language, compression_bands


def test_a_language_score_does_not_depend_on_its_neighbours():
    network = byte_language.ByteNetwork(["a", "b", "c"])
    rnd = random.Random(2)
    texts = ["".join(rnd.choices("abcdeé xyz", k=n)).encode() for n in (3, 90, 500, 2_000, 7)]
    alone = [byte_language.predict(network, [t])[0] for t in texts]
    for order in ([4, 3, 2, 1, 0], [2, 0, 4, 1, 3]):
        for (lang, score), k in zip(byte_language.predict(network, [texts[k] for k in order]), order):
            assert lang == alone[k][0] and abs(score - alone[k][1]) < 1e-6


def test_fast_responses_equal_the_training_pass():
    network = byte_language.ByteNetwork(["a", "b"])
    rows = np.random.default_rng(1).integers(0, 256, (5, byte_language.WINDOW)).astype(np.uint8)
    assert np.allclose(network.responses(rows), network._forward(rows), atol=1e-5)


def test_every_byte_of_a_long_text_lies_in_a_chunk():
    size = compression_bands.CHUNK_BYTES
    for n in (0, 1, size - 1, size, size + 1, 2 * size - 1, 2 * size, 5 * size + 7):
        covered = {b for s in compression_bands.chunk_starts(n) for b in (s, s + size - 1)}
        assert (n < size and not covered) or (min(covered) == 0 and max(covered) == n - 1)


def test_random_characters_at_the_end_are_noticed():
    rnd = random.Random(3)
    words = ["".join(rnd.choices("etaoinshr", k=rnd.randint(2, 6))) for _ in range(300)]
    prose = " ".join(rnd.choices(words, k=900)).encode()[:4096]
    key = base64.b64encode(rnd.randbytes(2_900))
    pack = zstandard.ZstdCompressor(level=3)
    assert compression_bands.measure(prose + prose[::-1], pack)[-1]
    assert not compression_bands.measure(prose + key, pack)[-1] and not compression_bands.measure(key + prose, pack)[-1]
