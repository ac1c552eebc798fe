"""Toxicity by multiple-instance learning: labels for documents, scores for sentences.

A document is toxic if any of its sentences is. Each sentence gets a
probability from the hashed words it holds, and noisy-or combines them: the
document is clean only if every sentence is. Training sees document labels
alone, yet the fitted word weights score single sentences, so the offending
ones can be pointed out.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sizing import broadcast_if_small
from .samples import labelled_sample
from .textarrays import ALPHANUMERIC, LOWER_ASCII, Texts, pack, find_words, per_group, slices

BUCKET_BITS = 21
RESULT = "struct<score: double, sentences: array<struct<start: bigint, text: string, score: double>>>"

_ENDS_SENTENCE = np.zeros(256, bool)
_ENDS_SENTENCE[[0x21, 0x2E, 0x3F, 0x0A]] = True  # ! . ? and the end of a line


@dataclass
class ToxicityModel:
    """Weight of each hashed word, and of a sentence without any."""

    weights: np.ndarray
    bias: float


@dataclass
class Sentences:
    """Words of all sentences in order. Sentence i has words first[i] to first[i + 1]; texts likewise have sentences."""

    word: np.ndarray
    first: np.ndarray
    of_text: np.ndarray
    start: np.ndarray
    end: np.ndarray


def split_sentences(texts: Texts) -> Sentences:
    words = find_words(texts, ALPHANUMERIC)
    ended = np.cumsum(_ENDS_SENTENCE[texts.data])[words.start]
    first = np.flatnonzero(np.append(True, ended[1:] != ended[:-1])) if len(ended) else np.zeros(0, int)
    return Sentences(
        (words.hash >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.append(first, len(ended)),
        np.searchsorted(first, words.first), words.start[first], words.end[np.append(first[1:], len(ended))[: len(first)] - 1],
    )


def _log_clean(model: ToxicityModel, s: Sentences) -> np.ndarray:
    """Log of each sentence's probability to be clean."""
    return -np.logaddexp(0, per_group(np.add, model.weights[s.word], s.first, 0.0).astype(np.float64) + model.bias)


def fit(labels: list[int], texts: list[str], rounds: int = 120, rate: float = 0.2, significance: float = 5.0) -> ToxicityModel:
    """Fit word weights to document labels (1: toxic) through noisy-or, by gradient descent with adaptive steps.

    Only words that occur in toxic documents more often, or less often, than
    chance explains get a weight: by at least `significance` standard
    deviations. Others would let the model learn single documents by heart.
    With labels of one kind only, or none, every text gets the same low score.
    """
    model = ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), -5.0)
    if len(set(labels)) < 2:
        return model
    toxic = np.array(labels) == 1
    column = pa.array(texts, pa.string())
    parts = [split_sentences(pack(column[a:b], LOWER_ASCII)) for a, b in slices(column)]
    join = lambda arrays: np.cumsum([0, *np.concatenate([np.diff(a) for a in arrays])])
    s = Sentences(np.concatenate([p.word for p in parts]), join([p.first for p in parts]),
                  join([p.of_text for p in parts]), np.zeros(0), np.zeros(0))
    sentence_of_word = np.repeat(np.arange(len(s.first) - 1), np.diff(s.first))
    text_of_sentence = np.repeat(np.arange(len(toxic)), np.diff(s.of_text))
    pairs = np.unique(text_of_sentence[sentence_of_word] << BUCKET_BITS | s.word)
    texts_with = [np.bincount(pairs[toxic[pairs >> BUCKET_BITS] == kind] & ((1 << BUCKET_BITS) - 1), minlength=1 << BUCKET_BITS)
                  for kind in (False, True)]
    expected = sum(texts_with) * toxic.mean()
    surprise = np.abs(texts_with[1] - expected) / np.sqrt(expected * (1 - toxic.mean()) + 1)
    kept = surprise[s.word] >= significance
    used, word = np.unique(s.word[kept], return_inverse=True)
    sentence_of_word = sentence_of_word[kept]
    balance = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())
    x, first_moment, second_moment = np.append(np.zeros(len(used)), model.bias), 0.0, 0.0
    for t in range(1, rounds + 1):
        z = np.bincount(sentence_of_word, x[:-1][word], len(s.first) - 1) + x[-1]
        log_clean = -np.logaddexp(0, z)
        clean = np.exp(np.bincount(text_of_sentence, log_clean, len(toxic)))
        pull = balance * np.where(toxic, -clean / np.maximum(1 - clean, 1e-9), 1.0)
        slope = pull[text_of_sentence] * (1 - np.exp(log_clean))
        g = np.append(np.bincount(word, slope[sentence_of_word], len(used)), slope.sum())
        first_moment = 0.9 * first_moment + 0.1 * g
        second_moment = 0.99 * second_moment + 0.01 * g * g
        x -= rate * (first_moment / (1 - 0.9**t)) / (np.sqrt(second_moment / (1 - 0.99**t)) + 1e-9)
    model.weights[used], model.bias = x[:-1], float(x[-1])
    return model


def predict(texts: pa.Array, model: ToxicityModel) -> pa.Array:
    """Score of each text, and its sentences that are likelier toxic than not."""
    scores, found = [], []
    for a, b in slices(texts):
        packed = pack(texts[a:b], LOWER_ASCII)
        s = split_sentences(packed)
        log_clean = _log_clean(model, s)
        scores.append(-np.expm1(per_group(np.add, log_clean, s.of_text, 0.0)))
        here: list[list] = [[] for _ in range(b - a)]
        for i in np.flatnonzero(log_clean < np.log(0.5)):
            doc = int(np.searchsorted(s.of_text, i, "right")) - 1
            here[doc].append({
                "start": int(s.start[i] - packed.start[doc]),
                "text": packed.data[s.start[i] : s.end[i]].tobytes().decode("utf-8", "replace"),
                "score": float(-np.expm1(log_clean[i])),
            })
        found += here
    kind = pa.list_(pa.struct([("start", pa.int64()), ("text", pa.string()), ("score", pa.float64())]))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(scores or [np.zeros(0)])), pa.array(found, kind)],
                                      ["score", "sentences"])


def labelled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that have a label (doc_id, toxic), with it. Labels are broadcast while their number is small."""
    return documents.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id")


def train_toxicity_model(labelled: DataFrame, per_label: int = 1500) -> ToxicityModel:
    """Fit a model on about `per_label` documents (doc_id, text, toxic) of each label."""
    return fit(*labelled_sample(labelled, "doc_id", "toxic", "text", per_label))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """A struct of the whole text's `score` (0 to 1) and the offending `sentences`.

    A sentence has its byte offset in the text. Null, empty and wordless texts score 0.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def toxicity(texts: pa.Array) -> pa.Array:
        return predict(texts, shared.value)

    return toxicity(text)
