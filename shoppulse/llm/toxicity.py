"""Toxic documents and the sentences that make them so, by multiple-instance learning."""

from __future__ import annotations

import functools
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

# Labelled documents of each class that are learned from, at most, and the longest of them.
SAMPLE_DOCS = 3000
SAMPLE_DOC_CHARS = 20_000
FEATURES = 4000
MIN_DOCS = 5
ROUNDS = 400
# Texts with many more sentences need more proof of each, or else the small doubts in a long text would add up.
USUAL_SENTENCES = 100

# Words, or the end of a sentence.
TOKEN = re.compile(r"[^\W\d_]+|[.!?\n]+")
ENDS = frozenset(".!?\n")


def word_features(word: str) -> list[str]:
    """A word and its first letters, for words that share a stem."""
    return [word, *(word[:k] + "-" for k in range(3, min(9, len(word))))]


class ToxicityModel:
    """Sentence scores from word weights, combined by noisy-or to a document's score."""

    def __init__(self, weights: dict[str, float], bias: float):
        self.weights, self.bias = weights, bias
        self.known: dict[str, float] = {}

    def __reduce__(self) -> tuple:
        return _shared_model, (tuple(self.weights.items()), self.bias)

    def _weight(self, word: str) -> float:
        found = self.known.get(word)
        if found is None:
            if len(self.known) > 500_000:
                self.known.clear()
            found = self.known[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return found

    def sentences(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Log-odds of each sentence, and the place of its first token among the text's."""
        tokens = TOKEN.findall((text or "").lower())
        ends = np.array([t[0] in ENDS for t in tokens], bool)
        weights = np.array([self._weight(t) for t in tokens], float)
        starts = np.flatnonzero(np.r_[True, ends[:-1]]) if tokens else np.zeros(0, int)
        return self.bias + (np.add.reduceat(weights, starts) if tokens else np.zeros(0)), starts

    def score(self, text: str | None) -> float:
        """Chance that at least one sentence is toxic, which long texts are not more likely to have from the outset."""
        odds, _ = self.sentences(text)
        return float(-np.expm1(-np.logaddexp(0, odds - np.log1p(len(odds) / USUAL_SENTENCES)).sum()))

    def offending(self, text: str | None, least: float = 0.5) -> list[dict[str, float]]:
        """Sentences with a score of at least ``least``: start, end (code points) and score."""
        odds, starts = self.sentences(text)
        if not (odds >= np.log(least / (1 - least))).any():
            return []
        # lower case can change a text's length, so places are those of the text as it is
        places = [m.span() for m in TOKEN.finditer(text)]
        ends = [*starts[1:], len(places)]
        return [{"start": places[a][0], "end": places[min(b, len(places)) - 1][1], "score": float(p)}
                for a, b, p in zip(starts, ends, 1 / (1 + np.exp(-odds))) if p >= least and a < len(places)]


@functools.lru_cache(maxsize=2)
def _shared_model(weights: tuple[tuple[str, float], ...], bias: float) -> ToxicityModel:
    """A model whose known words serve all tasks of a process."""
    return ToxicityModel(dict(weights), bias)


def fit(texts: list[str], toxic: np.ndarray, weight: np.ndarray) -> ToxicityModel:
    """Fit word weights to document labels by gradient descent on the noisy-or likelihood."""
    docs = []
    for text in texts:
        bags, bag = [], []
        for token in TOKEN.findall(text.lower()):
            if token[0] in ENDS:
                bags.append(bag)
                bag = []
            else:
                bag += word_features(token)
        docs.append([*bags, bag])
    seen = [Counter(), Counter()]
    for doc, label in zip(docs, toxic):
        seen[int(label)].update({f for bag in doc for f in bag})
    number = np.array([max(1, (toxic == 0).sum()), max(1, (toxic == 1).sum())])
    shares = {f: (seen[0][f] / number[0], n / number[1]) for f, n in seen[1].items() if n >= MIN_DOCS}
    # how many standard errors the classes' shares are apart
    apart = {f: (b - a) / np.sqrt(((a + b) / 2 + 1e-9) * (1 / number).sum()) for f, (a, b) in shares.items()}
    names = sorted((f for f, z in apart.items() if z > 4), key=lambda f: (-apart[f], f))[:FEATURES]
    index = {f: k for k, f in enumerate(names)}
    sentence, feature, owner = [], [], []
    for d, doc in enumerate(docs):
        for bag in doc:
            hits = [index[f] for f in bag if f in index]
            sentence += [len(owner)] * len(hits)
            feature += hits
            owner.append(d)
    sentence, feature, owner = np.array(sentence, int), np.array(feature, int), np.array(owner, int)
    length = np.log1p(np.bincount(owner, minlength=len(docs)) / USUAL_SENTENCES)[owner]
    theta = np.append(np.zeros(len(names)), -5.0)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, ROUNDS + 1):
        odds = theta[-1] - length + np.bincount(sentence, theta[feature], len(owner))
        total = np.bincount(owner, np.logaddexp(0, odds), len(docs))  # -log(1 - score)
        slope = weight * np.where(toxic == 1, -1 / np.expm1(np.maximum(total, 1e-9)), 1.0)
        pull = slope[owner] / (1 + np.exp(-odds))
        gradient = np.append(np.bincount(feature, pull[sentence], len(names)), pull.sum()) / weight.sum()
        gradient[:-1] += 1e-4 * theta[:-1]
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient ** 2
        theta -= 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel({f: float(w) for f, w in zip(names, theta)}, float(theta[-1]))


def learn_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   toxic: str = "toxic", sample_docs: int = SAMPLE_DOCS,
                   sample_doc_chars: int = SAMPLE_DOC_CHARS) -> ToxicityModel:
    """Learn from at most ``sample_docs`` labelled documents of each class.

    Classes weigh as much as they have labels.  Only documents of up to
    ``sample_doc_chars`` characters are learned from.  Without labels of both
    classes, every text scores the same: 0 or 1 if one class is known, else 0.
    """
    known = (labels.select(F.col(doc_id).alias("id"), F.col(toxic).cast("int").alias("toxic"))
             .where("id is not null and toxic in (0, 1)"))
    counts = {r["toxic"]: r["count"] for r in known.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel({}, 50.0 if counts.get(1) else -50.0)
    order = [F.xxhash64("id"), F.col("id")]
    taken = (known.where("toxic = 0").orderBy(*order).limit(sample_docs)
             .union(known.where("toxic = 1").orderBy(*order).limit(sample_docs)))
    rows = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
            .where(F.length("text") <= sample_doc_chars)
            .join(F.broadcast(taken), "id")  # 2 * sample_docs rows
            .groupBy("id").agg(F.min("text").alias("text"), F.max("toxic").alias("toxic")).orderBy("id").collect())
    label = np.array([r["toxic"] for r in rows], int)
    number = np.bincount(label, minlength=2)
    if not number.all():
        return ToxicityModel({}, -50.0)
    weight = np.array([counts[k] / number[k] for k in (0, 1)])[label]
    return fit([r["text"] for r in rows], label, weight)


def toxicity_column(model: ToxicityModel, text: str) -> Column:
    """``score`` of a text column (0 to 1) and the ``sentences`` that offend: start, end, score."""
    kind = "score double, sentences array<struct<start: int, end: int, score: double>>"
    sentences = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

    @F.arrow_udf(kind)
    def of(texts: pa.Array) -> pa.Array:
        scores = [model.score(t.as_py()) for t in texts]
        found = [model.offending(t.as_py()) if s >= 0.5 else [] for t, s in zip(texts, scores)]
        return pa.StructArray.from_arrays([pa.array(scores, pa.float64()), pa.array(found, sentences)],
                                          ["score", "sentences"])

    return of(text)
