"""Toxicity by multiple-instance learning.

Only whole documents are labelled, but a few sentences make a document toxic.
A document is a bag of sentences: it is toxic unless every sentence is
harmless (noisy-or), and p is a logistic model of the character n-grams of the
sentence's words. A sentence without telling n-grams has the base rate p0, which
counts once a document, so that long texts are not toxic by their length:
1 - P = (1 - p0) * prod((1 - p_sentence) / (1 - p0)). The document labels train
the sentence model through that formula, so it can say which sentences offend.

Harmless sentences hold weakly telling words now and then, which would add up in
a text of thousands of sentences. The evidence of a document, -log(1 - P), is
therefore discounted by how much of it harmless texts of that length show.
"""

from __future__ import annotations

import re
import zlib
from array import array
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cratedig.llm.batches import bound_batches

_TOKEN = re.compile(rb"[0-9a-z\x80-\xff]+|[.!?\n]+")
_SENTENCE = re.compile(rb"[^.!?\n]+")
_BUCKETS = 1 << 20
#: An n-gram is used if it is this many standard errors, and this many times, more frequent in toxic documents.
_TELLING, _TIMES = 4, 4
_DECAY = 0.05
_STEPS = 400
_KEPT_WORDS = 150_000
#: Evidence fades once it is not above this many times what a harmless text of the length shows on average.
_TIMES_CHANCE = 5
#: Of texts with equal evidence the longer one ranks higher, by a difference too small to change a decision.
_LONGER = 1e-8
_RESULT = "struct<score: double, sentences: array<struct<start: int, end: int, score: double>>>"


def _grams(word: bytes) -> set[int]:
    """Hashed features: the word itself and its 4- and 5-grams, ends marked."""
    marked = b"^" + word + b"$"
    grams = {marked[i:i + n] for n in (4, 5) for i in range(len(marked) - n + 1)}
    return {zlib.crc32(g) % _BUCKETS for g in (*grams, b"=" + word)}


class _WordScores(dict):
    """Weight of each word, worked out on first use; inf marks the end of a sentence."""

    def __init__(self, weights: dict[int, float]):
        self.weights = weights

    def __missing__(self, token: bytes) -> float:
        if token[0] in b".!?\n":
            score = np.inf
        else:
            score = sum(self.weights.get(g, 0.0) for g in _grams(token))
        self[token] = score
        return score


@dataclass
class ToxicityModel:
    """Sentence model: a bias, the weights of hashed n-grams and the evidence that
    a harmless sentence shows on average."""

    bias: float
    weights: dict[int, float]
    flag_at: float = 0.3
    chance: float = 0.0

    def __post_init__(self):
        self._words = _WordScores(self.weights)

    def _sentences(self, text: bytes) -> np.ndarray:
        tokens = _TOKEN.findall(text.lower())
        scores = np.fromiter(map(self._words.__getitem__, tokens), float, len(tokens))
        ends = np.isinf(scores)
        sentence = np.cumsum(ends)
        logit = np.full(sentence[-1] + 1 if len(tokens) else 0, self.bias)
        telling = np.flatnonzero((scores != 0) & ~ends)
        for at, word in {(int(sentence[i]), tokens[i]) for i in telling}:  # a repeated word counts once
            logit[at] += self._words[word]
        return 1 / (1 + np.exp(-logit))

    def _evidence(self, found: np.ndarray) -> float:
        """What the sentences add to the base rate."""
        base = np.log1p(-1 / (1 + np.exp(-self.bias)))
        return float(len(found) * base - np.log1p(-np.minimum(found, 1 - 1e-9)).sum())

    def learn_chance(self, harmless: list[bytes]) -> None:
        """Take the average evidence of a sentence from harmless texts."""
        found = [self._sentences(text) for text in harmless]
        self.chance = sum(map(self._evidence, found)) / max(1, sum(map(len, found)))

    def score(self, texts: pa.Array) -> pa.Array:
        out = []
        for text in texts.cast(pa.binary()).to_pylist():
            if len(self._words) > _KEPT_WORDS:
                self._words.clear()
            found = self._sentences(text) if text else np.zeros(0)
            base = np.log1p(-1 / (1 + np.exp(-self.bias)))
            evidence = max(self._evidence(found), 0.0)
            if evidence:
                evidence *= np.exp(-_TIMES_CHANCE * self.chance * len(found) / evidence)
            score = float(-np.expm1(base * (1 + _LONGER * np.log2(1 + len(found))) - evidence)) if len(found) else 0.0
            spans = []
            if score >= self.flag_at:
                for m in _SENTENCE.finditer(text):
                    p = self._sentences(m[0])
                    if len(p) and p.max() >= self.flag_at:
                        start = len(text[:m.start()].decode())
                        spans.append({"start": start, "end": start + len(m[0].decode()), "score": float(p.max())})
            out.append({"score": score, "sentences": spans})
        return pa.array(out, pa.struct([("score", pa.float64()), ("sentences", pa.list_(pa.struct(
            [("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())])))]))


def fit(texts: list[bytes], toxic: np.ndarray, weight: np.ndarray) -> ToxicityModel:
    """Fit the sentence model to document labels (0/1), each with a weight."""
    seen = [Counter(), Counter()]
    for text, label in zip(texts, toxic):
        seen[int(label)].update({w for w in _TOKEN.findall(text.lower()) if w[0] not in b".!?\n"})
    count = np.zeros((2, _BUCKETS))
    for label in (0, 1):
        for word, n in seen[label].items():
            count[label][[*_grams(word)]] += n
    n0, n1 = max(1, (1 - toxic).sum()), max(1, toxic.sum())
    clean, bad, share = count[0] / n0, count[1] / n1, count.sum(axis=0) / (n1 + n0)
    telling = (bad - clean) / np.sqrt(np.maximum(share, 1e-9) * (1 / n1 + 1 / n0)) >= _TELLING
    telling &= (count[1] >= 3) & (bad >= _TIMES * clean)
    column = np.where(telling, np.cumsum(telling) - 1, -1).tolist()
    known = {}
    for word in seen[0].keys() | seen[1].keys():
        found = [column[g] for g in _grams(word) if column[g] >= 0]
        if found:
            known[word] = found
    del seen, count

    # Only sentences with telling n-grams; the others change nothing.
    rows, columns, owner = array("i"), array("i"), array("i")
    for document, text in enumerate(texts):
        for part in _SENTENCE.findall(text.lower()):
            found = [c for word in known.keys() & _TOKEN.findall(part) for c in known[word]]
            if found:
                rows.extend([len(owner)] * len(found))
                columns.extend(found)
                owner.append(document)
    rows, columns, owner = (np.array(x, np.int64) for x in (rows, columns, owner))
    plain = 1 - np.bincount(owner, minlength=len(texts))  # how often the base rate is still to count, or was counted too often
    w, bias = np.zeros(int(telling.sum())), -6.0
    moment, square = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for step in range(1, _STEPS + 1):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(rows, w[columns], len(owner)) + bias, -30, 30)))
        p_plain = 1 / (1 + np.exp(-np.clip(bias, -30, 30)))
        harmless = np.bincount(owner, np.log1p(-p), len(texts)) + plain * np.log1p(-p_plain)
        harmless = np.exp(np.clip(harmless, -60, -1e-9))
        pull = weight * ((1 - toxic) - toxic * harmless / (1 - harmless))
        slope = p * pull[owner]
        gradient = np.append(np.bincount(columns, slope[rows], len(w)) + _DECAY * w, slope.sum() + p_plain * (plain * pull).sum())
        moment, square = 0.9 * moment + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        move = 0.1 * moment / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
        w, bias = np.maximum(w - move[:-1], 0), bias - move[-1]
    model = ToxicityModel(float(bias), {int(b): float(x) for b, x in zip(np.flatnonzero(telling), w) if x > 1e-3})
    model.learn_chance([text for text, label in zip(texts, toxic) if not label])
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", toxic: str = "toxic",
                   sample: int = 3000) -> ToxicityModel:
    """Train on the texts of at most `sample` labelled documents of each class,
    drawn by a hash of the id and weighted back to the shares of all labels.
    Labels that are null, or whose document is missing, are not used; without
    labels of both classes nothing is toxic."""
    known = labels.where(F.col(toxic).isin(0, 1)).select(F.col(doc_id).alias("id"), F.col(toxic).cast("int").alias("toxic"))
    totals = dict(known.groupBy("toxic").count().collect())
    drawn = [known.where(F.col("toxic") == c).orderBy(F.xxhash64("id"), "id").limit(sample) for c in (0, 1)]
    texts = docs.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    rows = texts.join(F.broadcast(drawn[0].union(drawn[1])), "id").select("id", "toxic", "text").collect()
    rows = sorted((r for r in rows if r["text"]), key=lambda r: (r["id"], r["toxic"], r["text"]))
    label = np.array([r["toxic"] for r in rows], float)
    if not 0 < label.sum() < len(label):
        return ToxicityModel(-30.0, {})
    share = [totals[c] / max(1, (label == c).sum()) for c in (0, 1)]
    weight = np.where(label == 1, share[1], share[0])
    return fit([bytes(r["text"]) for r in rows], label, weight * len(label) / weight.sum())


def _scorer(model):
    def score(texts: pa.Array) -> pa.Array:
        return model.value.score(texts)

    return F.arrow_udf(score, _RESULT).asNondeterministic()


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """`docs` with a column `toxicity`: the probability that the text is toxic
    and its offending sentences (character offsets and their own probability).
    Null and empty texts score 0; a column named `toxicity` is replaced."""
    bound_batches(docs.sparkSession)
    return docs.withColumn("toxicity", _scorer(docs.sparkSession.sparkContext.broadcast(model))(F.col(text)))


def held_out(doc_id):
    """Whether a document is kept from training: one fold of four by its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a model trained on three of four folds."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(~held_out(F.col("doc_id")))
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    score = F.col("toxicity.score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score"),
                         F.when(score >= 0.3, 1).otherwise(0).alias("predicted"))
