"""Language identification with averaged subword embeddings.

Each run of three or four letters, word edges included, picks a row of a
small hashed embedding table. The mean of a text's rows goes through a linear
softmax over the languages. Both are trained by stochastic gradient descent
on a bounded sample of labelled documents. For prediction the two are
multiplied out, so a text costs one table look-up per subword.

Scores are calibrated on documents kept back from training: a temperature
makes them probabilities, and a threshold marks texts to reject, such as text
in none of the known languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .samples import labelled_sample
from .textarrays import LOWER_ASCII, Texts, pack, slices

UNKNOWN = "und"
BUCKET_BITS = 16
DIMENSIONS = 16
RESULT = "struct<lang_pred: string, score: double, rejected: boolean>"

#: Lower-case letters as they are, every other ASCII byte as 0.
_LETTERS = np.where((LOWER_ASCII >= 0x61) & (LOWER_ASCII < 0x7B) | (LOWER_ASCII >= 0x80), LOWER_ASCII, 0).astype(np.uint32)


@dataclass
class LanguageModel:
    """Evidence per subword and language, with the calibrated temperature and threshold."""

    languages: list[str]
    evidence: np.ndarray
    temperature: float
    threshold: float


def subwords(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed subwords of all texts in order, and where each text's subwords begin."""
    b = _LETTERS[texts.data]
    three = b[:-2] | b[1:-1] << np.uint32(8) | b[2:] << np.uint32(16)
    inner = b[1:-1] != 0
    at3 = np.flatnonzero(inner)
    at4 = np.flatnonzero(inner[:-1] & inner[1:])
    shift = np.uint32(32 - BUCKET_BITS)
    ids3 = three[at3] * np.uint32(0x9E3779B1) >> shift
    ids4 = (three[at4] | b[at4 + 3] << np.uint32(24)) * np.uint32(0x85EBCA6B) >> shift
    first3, first4 = (np.append(np.searchsorted(at, texts.start - 1), len(at)) for at in (at3, at4))
    order = np.empty(len(ids3) + len(ids4), np.uint32)
    # Each text's triples, then its quadruples.
    order[np.arange(len(ids3)) + np.repeat(first4[:-1], np.diff(first3))] = ids3
    order[np.arange(len(ids4)) + np.repeat(first3[1:], np.diff(first4))] = ids4
    return order, first3 + first4


def _mean_evidence(texts: pa.Array, evidence: np.ndarray) -> np.ndarray:
    """Mean table row of each text; zeros for a text without letters."""
    out = np.zeros((len(texts), evidence.shape[1]), np.float64)
    for a, b in slices(texts):
        ids, first = subwords(pack(texts[a:b]))
        full = np.flatnonzero(np.diff(first))
        if len(full):
            sums = np.add.reduceat(evidence[ids], first[full], axis=0)
            out[a + full] = sums / np.diff(first)[full, None]
    return out


def _has_letter(text: str | None) -> bool:
    return any(map(str.isalpha, text or ""))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(labels: list[str], texts: list[str], epochs: int = 4, rate: float = 0.5, false_rejects: float = 0.001,
        seed: int = 5) -> LanguageModel:
    """Train on labelled texts; every fifth is kept back to calibrate the scores.

    Kept-back texts without a letter are left out of the calibration: they are
    rejected anyway, and their even scores would pull the threshold down.
    The threshold would reject a share of `false_rejects` of the kept-back
    documents, and never a text whose language has most of the probability.
    Without labelled texts the model knows no language and rejects everything.
    """
    languages = sorted(set(labels))
    if not languages:
        return LanguageModel([], np.zeros((1 << BUCKET_BITS, 0), np.float32), 1.0, 0.5)
    truth = np.searchsorted(languages, labels)
    column = pa.array(texts, pa.string())
    examples = []
    for a, b in slices(column):
        ids, first = subwords(pack(column[a:b]))
        examples += [np.unique(ids[i:j], return_counts=True) for i, j in zip(first, first[1:])]
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 1 / DIMENSIONS, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    softmax = np.zeros((DIMENSIONS, len(languages)), np.float32)
    held = np.arange(len(texts)) % 5 == 4
    learn = np.array([i for i, (ids, _) in enumerate(examples) if len(ids) and not held[i]], int)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in rng.permutation(learn):
            ids, n = examples[i]
            share = (n / n.sum()).astype(np.float32)
            rows = table[ids]
            mean = share @ rows
            error = _softmax(mean @ softmax)
            error[truth[i]] -= 1
            # A row's share is tiny, so its step is taken relative to the mean's.
            table[ids] = rows - step * np.sqrt(share)[:, None] * (softmax @ error)
            softmax -= step * np.outer(mean, error)
    evidence = table @ softmax
    model = LanguageModel(languages, evidence, 1.0, 0.5)
    kept_back = np.array([i for i in np.flatnonzero(held) if _has_letter(texts[i])], int)
    if len(kept_back):
        logits, right = _mean_evidence(column.take(kept_back), evidence), truth[kept_back]
        # One label in a hundred may be wrong; without that, scores would tend to 1.
        wanted = np.full(logits.shape, 0.01 / len(languages))
        wanted[np.arange(len(right)), right] += 0.99
        loss = {t: -(wanted * np.log(_softmax(logits / t) + 1e-300)).sum() for t in np.geomspace(0.01, 20, 60)}
        model.temperature = float(min(loss, key=loss.get))
        scores = _softmax(logits / model.temperature).max(axis=1)
        model.threshold = float(min(0.5, np.quantile(scores, false_rejects)))
    return model


def predict(texts: pa.Array, model: LanguageModel) -> pa.Array:
    """Language, probability and rejection of each text."""
    names, score = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
    if model.languages:
        p = _softmax(_mean_evidence(texts, model.evidence) / model.temperature)
        names, score = np.array(model.languages, object)[p.argmax(axis=1)], p.max(axis=1)
        for i, text in enumerate(texts.to_pylist()):
            if not _has_letter(text):
                names[i], score[i] = UNKNOWN, 0.0
    rejected = (names == UNKNOWN) | (score < model.threshold)
    return pa.StructArray.from_arrays(
        [pa.array(names, pa.string()), pa.array(score), pa.array(rejected)], ["lang_pred", "score", "rejected"]
    )


def train_language_model(labelled: DataFrame, per_language: int = 800) -> LanguageModel:
    """Fit a model on about `per_language` documents (doc_id, text, lang) of each language."""
    return fit(*labelled_sample(labelled, "doc_id", "lang", "text", per_language))


def identify(documents: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """A struct of `lang_pred`, `score` (0 to 1) and `rejected` for each document's whole text.

    Null texts and texts without a letter get `und`, score 0, and are rejected.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def language(texts: pa.Array) -> pa.Array:
        return predict(texts, shared.value)

    return language(text)
