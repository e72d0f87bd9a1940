"""Text operators against plain versions of themselves, on small rows made up for the tests."""

import itertools
import os
import random
from collections import Counter

import numpy as np
import pytest
import zstandard
from tokenizers import Tokenizer

from parcelforge.llm import (byte_language, compression_bands, decontamination, latent_states, license_scan,
                             quotation_linking, shingle_join, source_mixing, token_counts, toxicity)

rng = random.Random(1)
WORDS = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(300)]
LONG = " ".join(rng.choices(WORDS, k=30_000))
# Odd texts that every operator must take: null, empty, blank, one word, repeated rows, a very long text.
ODD = [None, "", " \t\n", "word", "word", LONG, "a b a b a b a b", "Été \U0001F600 naïve\x1c x\x85y ա֋"]


def table(spark, texts, **more):
    """A documents table with an extra column whose name clashes with results."""
    rows = [(i, t, more.get("lang", ["en"] * len(texts))[i], f"s{i % 3}" if i % 5 else None, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, SCORE int")


def edited(text, share):
    return " ".join(rng.choice(WORDS) if rng.random() < share else w for w in text.split())


def test_components_equal_brute_force(spark):
    base = [" ".join(rng.choices(WORDS, k=rng.choice([4, 6, 9, 40, 150]))) for _ in range(25)]
    texts = ODD + base + [edited(t, share) for t in base for share in (0, 0.01, 0.02, 0.03, 0.05)]
    sets = []
    for t in texts:
        w = (t or "").lower().encode().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and sets[b] and 4 * len(sets[a] & sets[b]) >= 3 * len(sets[a] | sets[b]):
            low, high = sorted((label[a], label[b]))
            label = [low if x == high else x for x in label]
    got = {r[0]: (r[1], r[2]) for r in shingle_join.near_duplicates(table(spark, texts)).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_large_families_are_compared_in_squares(spark, monkeypatch):
    monkeypatch.setattr(shingle_join, "PART", 8)
    base = " ".join(rng.choices(WORDS, k=200))
    texts = [base] + [edited(base, 0.01) for _ in range(40)]
    found = shingle_join.near_duplicates(table(spark, texts)).collect()
    assert len({r["component_id"] for r in found}) < 6


def test_token_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ODD + ["it's <|endoftext|> we'll  see\n\n 12three", "你好 рус ١٢", "''s 's   "]
    library = Tokenizer.from_file(path)
    expected = {i: len(library.encode(t or "", add_special_tokens=False)) for i, t in enumerate(texts)}
    got = token_counts.add_token_counts(table(spark, texts), path)
    assert {r["doc_id"]: r["n_tokens"] for r in got.collect()} == expected


def test_repeated_windows_and_bands():
    for _ in range(200):
        words = rng.choices([b"a", b"b", b"c"], k=rng.randint(0, 25))
        grams = Counter(zip(words, words[1:], words[2:]))
        expected = {i + k for i in range(len(words) - 2) for k in range(3) if grams[tuple(words[i:i + 3])] > 1}
        assert compression_bands.repeated_window_words(words) == len(expected)
    pack = zstandard.ZstdCompressor(level=3)
    noise = bytes(rng.choices(range(33, 127), k=9000))
    assert compression_bands.measure(LONG.encode(), pack)[-1]
    assert not compression_bands.measure(noise, pack)[-1]
    assert not compression_bands.measure(b"the same line again\n" * 900, pack)[-1]


def test_quality_of_odd_texts(spark):
    rows = {r["doc_id"]: r for r in compression_bands.add_quality(table(spark, ODD)).collect()}
    assert len(rows) == len(ODD) and not rows[0]["kept"] and rows[0]["n_words"] == 0 and rows[5]["kept"]
    assert rows[6]["n_repeat_words"] == 8


def test_edit_distance_and_leaks(spark):
    def plain(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        return min(row)

    for _ in range(200):
        item, text = ("".join(rng.choices("abc", k=rng.randint(1, n))) for n in (12, 30))
        assert decontamination.edit_distance(item, text, 99) == plain(item, text)
    item = " ".join(rng.choices(WORDS, k=40))
    changed = item[:50] + "x" + item[52:]
    texts = ODD + [f"{LONG[:3000]} {changed.upper()} {LONG[:500]}", item, edited(item, 0.6)]
    items = spark.createDataFrame([(9, item), (8, None), (7, "")], "item_id bigint, text string")
    found = {(r[0], r[1]) for r in decontamination.leaked_items(table(spark, texts), items).collect()}
    assert found == {(len(ODD), 9), (len(ODD) + 1, 9)}


@pytest.mark.parametrize("item, copy", [
    ("L’été dernier, l’élève a répété à sa mère où était née la fée", None),
    ("Съешь же ещё этих мягких французских булок, да выпей чаю", None),
    ("Η γρήγορη αλεπού πηδάει πάνω από τον τεμπέλη σκύλο", "Η ΓΡΗΓΟΡΗ ΑΛΕΠΟΥ ΠΗΔΑΕΙ ΠΑΝΩ ΑΠΟ ΤΟΝ ΤΕΜΠΕΛΗ ΣΚΥΛΟ"),
    ("Işıklı kıyıda iki kişi ılık rüzgarı dinledi", "IŞIKLI KIYIDA İKİ KİŞİ ILIK RÜZGARI DİNLEDİ"),
    ("It's what he's said: they're sure we'll go, and I'd say it isn't", "It’s what he’s said – they’re sure we’ll go… and I’d say it isn’t"),
    ("an ordinary example sentence", "an ordi\u00ADnary exam\u00ADple sen\u00ADtence"),
])
def test_leaks_are_found_whatever_their_case_and_punctuation(item, copy):
    # Sentences made up for the test.
    items = decontamination.Items([(1, item.encode())], decontamination.ERROR_SHARE)
    assert items.find(decontamination.level(f"Une «{copy or item.upper()}» ?".encode())) == [(1, 0)]


def test_ordinary_short_answers_are_no_leaks():
    items = decontamination.Items([(1, b"Yes."), (2, b"The answer is seventeen apples.")], decontamination.ERROR_SHARE)
    assert items.find(decontamination.level(b"Yes, the answer is seventeen apples")) == [(2, 0)]


def test_vowel_signs_tell_words_apart():
    assert decontamination.level("की".encode()) != decontamination.level("का".encode())


def test_mix_meets_targets_and_repeats_itself(spark):
    texts = ODD + [" ".join(rng.choices(WORDS, k=rng.randint(1, 60))) for _ in range(400)]
    docs = table(spark, texts).select("doc_id", "source", source_mixing.word_count().alias("size"))
    rows = source_mixing.mix_counted(docs).collect()
    assert {r["doc_id"]: r["size"] for r in rows} == {i: len((t or "").encode().split()) for i, t in enumerate(texts)}
    assert sorted(rows, key=str) == sorted(source_mixing.mix_counted(docs.repartition(3)).collect(), key=str)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        largest = max(r["size"] for r in own)
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= largest / 2 + 1
        assert all(r["taken"] <= 2 * r["size"] for r in own)


def test_flow_uses_shared_documents_where_they_are_needed():
    groups = {"a": (["x"], 10), "ab": (["x", "y"], 10)}
    assert source_mixing.cheapest_flow(groups, {"x": 10, "y": 10}, 2) == {"a": 10, "ab": 10}


def test_license_places_and_labels(spark):
    texts = ODD + ["Licensed under CC BY-NC 4.0.", "MIT License, mit license", "mit der Apache-License; GNU General Public License v3"]
    rows = {r["doc_id"] - len(ODD): r for r in license_scan.scan_licenses(table(spark, texts)).collect()}
    assert (rows[0]["base_labels"], rows[0]["labels"]) == ("cc-by", "cc-by,cc-by-nc")
    assert (rows[1]["n_base"], rows[1]["first_word"], rows[1]["last_word"]) == (2, 0, 2)
    assert (rows[2]["base_labels"], rows[2]["first_word"], rows[2]["last_word"]) == ("apache,gpl", 2, 4)
    assert rows[-len(ODD)]["n_words"] == 0 and rows[-len(ODD)]["labels"] == ""


def test_licenses_are_found_without_further_words_and_by_their_wording(spark):
    expected = {
        "Photo: A. Smith, CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa", "Apache-2.0": "apache", "WTFPL": "wtfpl", "0BSD": "0bsd",
        "under the terms of the GPL": "gpl", "Wir fahren mit dem Rad.": "",
        "Redistribution and use in source and binary forms": "bsd",
        "Permission is hereby granted, free of charge": "mit",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice": "isc"}
    rows = license_scan.scan_licenses(table(spark, list(expected))).collect()
    assert {r["text"]: r["labels"] for r in rows} == expected


def test_forward_recursion_equals_the_sum_over_all_paths():
    model = latent_states.Model.guess(np.array([5.0, 3.0, 2.0]))
    text = [0, 2, 1, 1]
    total = sum(model.start[p[0]] * np.prod([model.move[a, b] for a, b in zip(p, p[1:])])
                * np.prod([model.emit[w, s] for w, s in zip(text, p)])
                for p in itertools.product(range(latent_states.STATES), repeat=len(text)))
    steps, filled = latent_states.columns([np.array(text), np.array([1])])
    found = model.forward(steps, filled, np.repeat(model.start[None], 2, 0))[0]
    assert np.isclose(found[0], np.log(total))


def test_language_model_counts_and_gain(spark):
    texts = ODD + [" ".join(rng.choices(WORDS[:100] if i % 2 else WORDS[100:], k=80)) for i in range(80)]
    docs = table(spark, texts).selectExpr("*", "doc_id % 4 != 0 AS learn")
    rows = latent_states.score_texts(docs, "learn").collect()
    counts = Counter(w for i, t in enumerate(texts) if i % 4 for w in [*(t or "").encode().lower().split(), b""])
    unit = np.log10(sum(counts.values()) + len(counts) + 1)
    for r in rows:
        own = [*(texts[r["doc_id"]] or "").encode().lower().split(), b""]
        assert (r["n_tokens"], r["n_known"]) == (len(own), sum(counts[w] > 0 for w in own))
        assert np.isclose(r["base_score"], sum(np.log10(counts[w] + 1) for w in own) - len(own) * unit)
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)


def test_networks_learn_and_take_odd_texts(spark):
    def made(letters):  # made-up languages that differ in their letters
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(60))
    texts = ODD + [made("abcde" if i % 2 else "defgh") for i in range(120)]
    lang = [None] * len(ODD) + ["one" if i % 2 else "two" for i in range(120)]
    docs = table(spark, texts, lang=lang)
    rows = byte_language.add_language(docs, docs.where("doc_id % 3 > 0")).collect()
    assert all(r["lang_pred"] == r["lang"] for r in rows if r["lang"] and r["doc_id"] % 3 == 0)
    assert {r["lang_pred"] for r in rows if r["doc_id"] < 3} == {"und"}

    # "insult" is a made-up marker of toxic texts.
    marked = ODD + [edited(made("abcde") + " insult" * 6 * (i % 2), 0.1) for i in range(120)]
    labels = spark.createDataFrame([(i + len(ODD), i % 2) for i in range(120)], "doc_id bigint, toxic int")
    docs = table(spark, marked)
    rows = toxicity.add_toxicity(docs, docs, labels.where("doc_id % 3 > 0")).collect()
    right = [r["predicted"] == (r["doc_id"] - len(ODD)) % 2 for r in rows if r["doc_id"] >= len(ODD) and r["doc_id"] % 3 == 0]
    assert sum(right) >= 0.9 * len(right)
    assert all(r["score"] == 0 for r in rows if r["doc_id"] < 3)


def test_toxicity_network_is_not_trained_in_the_driver(spark, monkeypatch):
    # "insult" is a made-up marker of toxic texts.
    docs = spark.createDataFrame([(i, "an insult" if i % 2 else "a greeting") for i in range(40)], "doc_id bigint, text string")
    monkeypatch.setattr(toxicity.ToxicityNetwork, "train", lambda *a, **k: pytest.fail("trained in the driver"))
    scored = toxicity.add_toxicity(docs, docs, docs.selectExpr("doc_id", "CAST(doc_id % 2 AS int) AS toxic"))
    assert scored.where("predicted = doc_id % 2").count() == 40


def test_threads_follow_quotes(spark):
    # A made-up mail exchange.
    mails = [(1, 1, "Shall we meet?\nOn Monday?"), (2, 2, "> Shall  we MEET?\n> On Monday?\nYes."),
             (3, 3, ">> Shall we meet?\n>> On Monday?\n> Yes.\nGood."), (4, 4, None), (5, 5, "> unknown\nHello")]
    rows = quotation_linking.link_quotations(
        spark.createDataFrame(mails, "id bigint, day int, text string"), "id", "day").collect()
    assert {r["message_id"]: (r["parent_id"], r["thread_id"], r["depth"], r["text"]) for r in rows} == {
        1: (None, 1, 0, "Shall we meet?\nOn Monday?"), 2: (1, 1, 1, "Yes."), 3: (2, 1, 2, "Good."),
        4: (None, 4, 0, ""), 5: (None, 5, 0, "Hello")}


def parents(spark, *mails):
    rows = quotation_linking.link_quotations(spark.createDataFrame(
        list(enumerate(mails)), "id bigint, text string"), "id", "id").collect()
    return [r["parent_id"] for r in sorted(rows, key=lambda r: r["message_id"])]


def test_a_reply_may_quote_parts_of_a_message(spark):
    # A made-up mail exchange.
    assert parents(
        spark, "Hello all,\n\nthe pump is broken.\nWho can mend it?\n\nAlso, the lamp flickers.", "Hello all,\n\nlunch is at noon.",
        "> Also, the lamp flickers.\nI have a new one.", "> Who can mend it?\nI can.",
        "> Hello all,\n>\n> the pump is broken. Who\n> can mend it?\nAsk Kim.") == [None, None, 0, 0, 0]


def test_frequent_sentences_do_not_merge_threads(spark):
    # Made-up mails: both threads hold the same thanks, and the last two mails answer one that is missing.
    assert parents(
        spark, "The red car is sold.", "The blue boat is sold.", "> The red car is sold.\nThanks.", "> The blue boat is sold.\nThanks.",
        ">> The red car is sold.\n> Thanks.\nWelcome.", "> Thanks.\nFor what?", ">> The blue boat is sold.\n> To whom?\nTo Kim.",
        "Thanks.", ">> The red car is sold.\n> Thanks.\nSure.") == [None, None, 0, 1, 2, 3, 1, None, 2]


@pytest.mark.parametrize("run", [
    shingle_join.near_duplicates, compression_bands.add_quality, license_scan.scan_licenses,
    lambda d: latent_states.score_texts(d.selectExpr("*", "true AS learn"), "learn"),
    lambda d: byte_language.add_language(d, d), lambda d: toxicity.add_toxicity(d, d, d.selectExpr("doc_id", "1 AS toxic")),
    lambda d: source_mixing.mix_counted(d.selectExpr("doc_id", "source", "1L AS size")),
    lambda d: token_counts.add_token_counts(d, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")),
    lambda d: decontamination.leaked_items(d, d.selectExpr("doc_id AS item_id", "text")),
    lambda d: quotation_linking.link_quotations(d, "doc_id", "doc_id"),
])
def test_empty_tables_give_empty_results(spark, run):
    assert run(table(spark, ODD).where("false")).collect() == []
