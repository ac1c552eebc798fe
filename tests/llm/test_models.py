"""Models and text measures: brute-force comparisons, held-out accuracy and odd texts."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from ontoloom.llm import language_id, license_scan, quality, textarrays, toxicity

ODD = [None, "", " ", "a", "é\né\n é\n\n", "|", "a b c d e a b c d e", "x\n" * 9, "7 7 7", "word " * 3000]
DOCUMENT = "doc_id long, text string, lang string, score string"

# Made-up words stand in for languages and insults.
SYLLABLES = {"aa": ["ka", "to", "mi"], "bb": ["sch", "ung", "pf"], "cc": ["eau", "oi", "que"]}
RUDE = ["grumpf", "blargh"]


def sentence(rng, lang="aa", words=12):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(words)) + "."


def test_base_counts_match_a_plain_reading():
    rng = random.Random(1)
    texts = ODD + ["".join(rng.choices(["a", "b ", "é", "\n", " ", "|", "\t"], k=rng.randrange(60))) for _ in range(300)]
    found = quality.measure(pa.array(texts, pa.string()), np.zeros(1 << quality.BUCKET_BITS, np.float32)).to_pylist()
    for text, row in zip(texts, found):
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(5)}
        expected = [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)]
        assert [row[c] for c in quality.COUNTS] == expected, text[:80]


def test_results_do_not_depend_on_how_texts_are_sliced(monkeypatch):
    texts = pa.array(ODD + ["some more text"] * 3, pa.string())
    ratio = np.random.default_rng(1).normal(size=1 << quality.BUCKET_BITS).astype(np.float32)
    whole = quality.measure(texts, ratio)
    monkeypatch.setattr(quality, "slices", lambda t: textarrays.slices(t, 1))
    assert quality.measure(texts, ratio) == whole


def test_quality_keeps_clean_text_and_rejects_debris(spark):
    rng = random.Random(2)
    clean = [(i, " ".join(sentence(rng) for _ in range(5)), None, None) for i in range(60)]
    debris = [(100 + i, " ".join(w + "$$$" for w in sentence(rng, words=40).split()), None, None) for i in range(10)]
    rows = spark.createDataFrame([*clean, *debris, (200, None, None, None), (None, "short", None, None)], DOCUMENT)
    trusted = spark.createDataFrame([(i,) for i in range(0, 60, 2)] * 2, "doc_id long")
    out = {r.doc_id: r for r in quality.quality_scores(rows, trusted).collect()}
    assert len(out) == 72
    assert all(out[i].kept for i in range(60)) and not any(out[i].kept for i in range(100, 110))
    assert out[200].base_failed and out[200].n_words == 0 and out[None].base_failed
    assert quality.quality_scores(rows.limit(0), trusted).count() == 0
    assert all(r.kept for r in quality.quality_scores(rows, trusted.limit(0)).where("not base_failed").collect())


def test_a_few_wrongly_trusted_documents_do_not_let_debris_pass(spark):
    rng = random.Random(7)
    clean = [(i, " ".join(sentence(rng) for _ in range(5)), None, None) for i in range(300)]
    # Made-up debris; the first 6 documents of it are trusted by mistake.
    debris = [(1000 + i, " ".join(w + "$$$" for w in sentence(rng, words=40).split()), None, None) for i in range(60)]
    trusted = spark.createDataFrame([(i,) for i in [*range(200), *range(1000, 1006)]], "doc_id long")
    out = {r.doc_id: r.kept for r in quality.quality_scores(spark.createDataFrame([*clean, *debris], DOCUMENT), trusted).collect()}
    assert all(out[i] for i in range(300)) and not any(out[i] for i in range(1000, 1060))


def test_language_model_on_held_out_text(spark):
    rng = random.Random(3)
    rows = [(i, sentence(rng, lang), lang, "x") for i, lang in enumerate(list(SYLLABLES) * 120)]
    frame = spark.createDataFrame(rows, DOCUMENT)
    model = language_id.train_language_model(frame.where("doc_id % 2 = 0"))
    odd = spark.createDataFrame([(-1, None, None, "x"), (-2, "123 !", None, "x"), (-3, "", None, "x")], DOCUMENT)
    out = frame.unionByName(odd).select("doc_id", "lang", language_id.identify(frame, model).alias("r")).collect()
    held = [r for r in out if r.doc_id >= 0 and r.doc_id % 2]
    assert sum(r.r.lang_pred == r.lang for r in held) > 0.98 * len(held)
    assert sum(r.r.rejected for r in held) <= 2
    assert all(r.r.lang_pred == "und" and r.r.rejected and r.r.score == 0 for r in out if r.doc_id < 0)
    assert all(0 <= r.r.score <= 1 for r in out)


def test_unknown_language_is_rejected_when_labelled_texts_lack_letters():
    rng = random.Random(6)
    labels = list(SYLLABLES) * 200
    texts = [sentence(rng, lang) for lang in labels]
    texts[4::50] = ["", "12 345", "?!"] * 4  # each of them is kept back for calibration
    model = language_id.fit(labels, texts)
    # Made-up words of a language that has no label.
    unknown = [" ".join("".join(rng.choices(["zyx", "wu", "hdl"], k=3)) for _ in range(12)) for _ in range(50)]
    known = [sentence(rng, lang) for lang in labels[:300]]
    assert sum(r["rejected"] for r in language_id.predict(pa.array(unknown), model).to_pylist()) >= 45
    assert sum(r["rejected"] for r in language_id.predict(pa.array(known), model).to_pylist()) <= 3


def test_language_model_without_labels_rejects_everything():
    out = language_id.predict(pa.array(["some text", None]), language_id.fit([], [])).to_pylist()
    assert all(r["lang_pred"] == "und" and r["rejected"] for r in out)


def test_toxicity_finds_the_offending_sentence(spark):
    rng = random.Random(4)
    texts = []
    for i in range(400):
        parts = [sentence(rng) for _ in range(6)]
        if i % 4 == 0:
            parts[i % 6] = parts[i % 6].replace(" ", f" {RUDE[i % 8 // 4]} ", 1)
        texts.append((i, " ".join(parts), int(i % 4 == 0)))
    frame = spark.createDataFrame([*texts, (1000, None, 0), (1001, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity_model(frame.where("doc_id < 200"))
    out = {r.doc_id: r for r in frame.select("*", toxicity.score_toxicity(frame, model).alias("r")).collect()}
    held = [out[i] for i in range(200, 400)]
    assert sum((r.r.score >= 0.5) == bool(r.toxic) for r in held) > 0.97 * len(held)
    marked = [s for r in held if r.toxic for s in r.r.sentences]
    assert marked and all(any(w in s.text for w in RUDE) for s in marked)
    assert all(r.text.encode()[s.start :].startswith(s.text.encode()) for r in held for s in r.r.sentences)
    assert out[1000].r.score == out[1001].r.score == 0


def test_licence_phrases_match_a_plain_search(spark):
    rng = random.Random(5)
    pieces = [*license_scan.PHRASES, "CC-BY-NC", "Apache License, Version 2.0", "under the", "mit license", "word", "é", "cc by nc"]
    texts = [None, "", "cc by nc cc by nc", *[" ".join(rng.choices(pieces, k=rng.randrange(12))) for _ in range(150)]]
    rows = spark.createDataFrame([(i // 2, t, None, "0.5") for i, t in enumerate(texts)], DOCUMENT)

    def plain(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        places = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(words))
                  if words[i : i + len(phrase.split())] == phrase.split()]
        at = [i for i, _ in places]
        return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))

    out = license_scan.scan_licenses(rows).collect()
    found = Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in out)
    assert found == Counter((i // 2, *plain(t)) for i, t in enumerate(texts))
    assert all((r.score > 0) == bool(r.labels) or r.score < 1 for r in out)


@pytest.mark.parametrize("edit", [lambda w: w, lambda w: w[:9] + w[10:], lambda w: [*w[:12], "of", "course", *w[12:]]])
def test_edited_licence_notice_is_found(spark, edit):
    words = edit(license_scan.NOTICES["mit"].split())
    text = "some words before " + " ".join(words) + " and after"
    row = license_scan.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.labels == "mit" and row.base_labels == "" and 0.7 <= row.score <= 1
    assert abs(row.spans[0].first - 3) <= 1
