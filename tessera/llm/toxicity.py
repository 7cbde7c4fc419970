"""Toxicity by multiple-instance learning.

Only whole documents carry labels, yet mostly one or two sentences make a
document toxic. So every sentence gets a probability of its own, and a
document is toxic if any of its sentences is (noisy-or):

    P(document) = 1 - (1 - p1)(1 - p2)...,   p = sigmoid(bias + word weights)

The weights are fitted so that these document probabilities match the
document labels; the sentence probabilities then show where the offence is.
A word is described by itself and its first letters, which lets inflected
forms that the sample lacks share what their stem has taught.

In a verdict only sentences clearly above the neutral level count. Otherwise
the faint probabilities of neutral sentences would add up, and any text would
be toxic if only it were long enough.
"""

from __future__ import annotations

import re
from array import array
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import keep_texts, map_texts, table

SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
WORD = re.compile(r"\w+")
STEMS = (4, 5, 6)
#: Words whose weights a task remembers before it starts afresh.
REMEMBERED = 500_000


def word_features(word: str) -> list[str]:
    return [word + "$", *(word[:n] for n in STEMS if len(word) >= n)]


class WordWeights(dict):
    """Word -> weight, worked out from the word's features when first met."""

    def __init__(self, weights: dict[str, float]):
        self.weights = weights

    def __missing__(self, word: str) -> float:
        if len(self) >= REMEMBERED:
            self.clear()
        weight = self[word] = sum(self.weights.get(f, 0.0) for f in word_features(word))
        return weight


@dataclass(frozen=True)
class ToxicityModel:
    """``bias`` of a sentence and the nonzero feature ``weights``."""

    bias: float
    weights: dict[str, float] = field(repr=False)

    def sentence_scores(self, text: str, words: WordWeights) -> list[tuple[int, int, float]]:
        """(start, end, log odds) of each sentence."""
        return [(m.start(), m.end(), self.bias + sum(map(words.__getitem__, set(WORD.findall(m[0].lower())))))
                for m in SENTENCE.finditer(text)] or [(0, 0, self.bias)]

    def probability(self, odds: np.ndarray) -> float:
        """Of a document whose sentences have these log odds, whatever their number.

        All neutral sentences together count as one. Others count by what they
        have above it, from the middle between neutral and even odds on: common
        words may have small weights by chance, which must not add up either.
        """
        neutral = np.logaddexp(0, self.bias)
        above = np.logaddexp(0, odds[odds > max(self.bias, self.bias / 2)]) - neutral
        return float(-np.expm1(-neutral - above.sum()))


def _instances(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
    """Feature ids, the sentence of each, the document of each sentence, and the features."""
    ids: dict[str, int] = {}
    known: dict[str, list[int]] = {}
    feature, sentence, document = array("i"), array("i"), array("i")
    for d, text in enumerate(texts):
        for m in SENTENCE.finditer(text) if text.strip(".!?\n") else [re.match("", "")]:
            for word in set(WORD.findall(m[0].lower())):
                if word not in known:
                    known[word] = [ids.setdefault(f, len(ids)) for f in word_features(word)]
                feature.extend(known[word])
                sentence.extend([len(document)] * len(known[word]))
            document.append(d)
    return *(np.array(x, np.int32) for x in (feature, sentence, document)), list(ids)


def _telling(feature: np.ndarray, document: np.ndarray, toxic: np.ndarray, n: int, least: float = 3.0) -> np.ndarray:
    """Which of ``n`` features occur in toxic documents more often, or less
    often, than chance explains (``least`` standard deviations)."""
    pairs = np.unique(document.astype(np.int64) * n + feature)
    seen = np.bincount(pairs % n, minlength=n)
    in_toxic = np.bincount((pairs % n)[toxic[pairs // n] > 0], minlength=n)
    rate = toxic.mean()
    return (np.abs(in_toxic - seen * rate) > least * np.sqrt(seen * rate * (1 - rate))) & (seen >= 4)


def fit(texts: list[str], labels: list[int], steps: int = 300, rate: float = 0.3, shrink: float = 2e-4) -> ToxicityModel:
    """Fit sentence weights to document labels by proximal gradient steps.

    ``shrink`` is an L1 penalty: it leaves neutral words at zero. Without
    both labels in the sample nothing can be told apart, and every sentence
    gets the sample's own rate.
    """
    toxic = np.array(labels, np.float64)
    if not len(toxic) or toxic.min() == toxic.max():
        return ToxicityModel(4.0 if len(toxic) and toxic[0] else -9.0, {})
    feature, sentence, document, names = _instances(texts)
    used = np.flatnonzero(_telling(feature, document[sentence], toxic, len(names)))
    new_id = np.full(len(names), -1, np.int32)
    new_id[used] = np.arange(len(used))
    keep = new_id[feature] >= 0
    feature, sentence = new_id[feature[keep]], sentence[keep]
    balance = np.where(toxic > 0, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean())) / len(toxic)
    weights, bias = np.zeros(len(used)), -5.0
    size_w, size_b = np.full(len(used), 1e-8), 1e-8
    for _ in range(steps):
        odds = bias + np.bincount(sentence, weights[feature], len(document))
        total = np.maximum(np.bincount(document, np.logaddexp(0, odds), len(toxic)), 1e-9)
        # d loss / d total, where P(document) = 1 - exp(-total)
        slope = balance * np.where(toxic > 0, -1 / np.expm1(np.minimum(total, 50)), 1.0)
        by_sentence = slope[document] / (1 + np.exp(-odds))
        grad_w, grad_b = np.bincount(feature, by_sentence[sentence], len(used)), by_sentence.sum()
        size_w += grad_w ** 2
        size_b += grad_b ** 2
        step = rate / np.sqrt(size_w)
        weights -= step * grad_w
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * shrink, 0)
        bias -= rate * grad_b / np.sqrt(size_b)
    return ToxicityModel(float(bias), {names[used[i]]: float(weights[i]) for i in np.flatnonzero(weights)})


def held_out(key: str = "doc_id") -> Column:
    """Rows that learning never sees: one key in three, by its checksum."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame, max_documents: int = 4000, max_chars: int = 200_000) -> ToxicityModel:
    """Fit on a bounded sample of the labelled documents that are not held out.

    At most ``max_documents`` documents, half of them toxic if there are so
    many, of at most ``max_chars`` characters each, come to the driver. Rows
    without an id or a label teach nothing.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()) \
        .groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = [usable.where(F.col("_toxic") == y).orderBy(*order).limit(max_documents // 2) for y in (0, 1)]
    # The sample has max_documents rows at most, so it may be broadcast.
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("_text")) \
        .join(F.broadcast(chosen[0].union(chosen[1])), "doc_id") \
        .where(F.length("_text") <= max_chars).select("doc_id", "_text", "_toxic").collect()
    rows.sort(key=lambda r: r[0])
    return fit([r[1] for r in rows], [r[2] for r in rows])


def score(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``doc_id, score, predicted, offending`` for every row of ``docs``.

    ``offending`` lists the sentences that are more likely toxic than not, as
    start, end (code points, end exclusive) and probability. Null and empty
    texts count as one sentence without words. Repeated rows are scored each.
    """
    def start():
        words = WordWeights(model.weights)

        def judge(texts: list[bytes]) -> list[tuple]:
            rows = []
            for raw in texts:
                found = model.sentence_scores(raw.decode("utf-8", "replace"), words)
                p = model.probability(np.array([o for _, _, o in found]))
                rows.append((p, int(p >= threshold),
                             [{"start": a, "end": b, "probability": float(1 / (1 + np.exp(-o)))}
                              for a, b, o in found if o > 0]))
            return rows
        return judge

    return map_texts(docs, ["doc_id"], "text", start,
                     "score double, predicted int, offending array<struct<start:int,end:int,probability:double>>")


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """``docs`` without the rows that :func:`score` predicts to be toxic, each judged by its own text."""
    def start():
        words = WordWeights(model.weights)

        def clean(raw: bytes) -> bool:
            odds = [o for _, _, o in model.sentence_scores(raw.decode("utf-8", "replace"), words)]
            return model.probability(np.array(odds)) < threshold
        return lambda texts: list(map(clean, texts))

    return keep_texts(docs, start)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones that are not held out."""
    docs = table(spark, folder, "documents")
    scored = score(docs, learn(docs, table(spark, folder, "labels")))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "offending")
