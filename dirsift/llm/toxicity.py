"""Toxicity scores from subword embeddings and a linear softmax, trained with numpy.

A word is the mean of the embeddings of its character n-grams, a text the mean
of its words, and a softmax over two classes reads the text's vector.  All
parts are trained together.  A misspelt insult shares most n-grams with the
insult itself, so it scores alike without ever having been seen.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from math import fsum

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WORD = re.compile(r"\w+")


def word_grams(word: str) -> set[str]:
    """A word with its ends marked, and all its n-grams of three to five characters."""
    marked = f"<{word}>"
    return {marked}.union(*([marked[i:i + n] for i in range(len(marked) - n + 1)] for n in (3, 4, 5)))


@dataclass
class ToxicityModel:
    """``weight`` is what each n-gram adds to the difference of the two class scores; others add nothing."""

    weight: dict[str, float]
    bias: float


def telling_grams(texts: list[str], toxic: list[int], least: int, deviations: float, most: int) -> list[str]:
    """N-grams found in ``least`` texts or more whose share of toxic texts differs from that of the others.

    The difference must exceed ``deviations`` standard deviations; the ``most`` clearest ones are returned.
    """
    found = [Counter(), Counter()]
    for text, label in zip(texts, toxic, strict=True):
        found[label].update(set().union(*map(word_grams, set(WORD.findall(text.lower())))))
    n = np.maximum(np.bincount(toxic, minlength=2), 1)
    grams = sorted(g for g in found[1].keys() | found[0].keys() if found[0][g] + found[1][g] >= least)
    if not grams:
        return []
    counts = np.array([[c[g] for g in grams] for c in found])
    share = counts.sum(axis=0) / n.sum()
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n[0] + 1 / n[1]))
    score = np.abs(counts[1] / n[1] - counts[0] / n[0]) / spread
    return [grams[i] for i in np.argsort(-score, kind="stable")[:most] if score[i] >= deviations]


def gram_shares(texts: list[str], grams: list[str]) -> np.ndarray:
    """For each text, the share of each n-gram: a text is the mean of its words, a word the mean of its n-grams."""
    place = {g: i for i, g in enumerate(grams)}
    rows = np.zeros((len(texts), len(grams)), dtype=np.float32)
    known: dict[str, tuple[int, list[int]]] = {}
    for row, text in zip(rows, texts, strict=True):
        counts = Counter(WORD.findall(text.lower()) or [""])
        total = counts.total()
        for word, n in counts.items():
            if word not in known:
                own = word_grams(word)
                known[word] = len(own), sorted(place[g] for g in own & place.keys())
            size, hits = known[word]
            if hits:
                row[hits] += n / total / size
    return rows


def train(texts: list[str], toxic: list[int], dim: int = 4, steps: int = 300, rate: float = 0.05, decay: float = 0.003,
          least: int = 5, deviations: float = 5.0, most: int = 4096, seed: int = 1) -> ToxicityModel:
    """Fit embeddings and softmax together with Adam on all texts at once.

    Only n-grams that differ clearly between the classes get an embedding, see
    :func:`telling_grams`; the rest would add the noise of a text's language and subject.
    """
    labels = np.array(toxic)
    grams = telling_grams(texts, toxic, least, deviations, most)
    rows = gram_shares(texts, grams)
    scale = 1 / np.sqrt(np.maximum((rows ** 2).mean(axis=0), 1e-12))  # even weight for rare and common n-grams
    rows *= scale

    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.01, (len(grams), dim)).astype(np.float32)
    out, bias = rng.normal(0, 0.3, (dim, 2)).astype(np.float32), np.zeros(2, dtype=np.float32)
    target = np.eye(2, dtype=np.float32)[labels]
    params = [table, out, bias]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    for step in range(1, steps + 1):
        docs = rows @ table
        scores = docs @ out + bias
        chance = np.exp(scores - scores.max(axis=1, keepdims=True))
        error = (chance / chance.sum(axis=1, keepdims=True) - target) / len(texts)
        slopes = (rows.T @ (error @ out.T) + decay * table, docs.T @ error + decay * out, error.sum(axis=0))
        for p, g, m, v in zip(params, slopes, first, second, strict=True):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            p -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    weight = table @ (out[:, 1] - out[:, 0]) * scale
    return ToxicityModel(dict(zip(grams, weight.tolist(), strict=True)), float(bias[1] - bias[0]))


class Scorer(dict):
    """Score of each word, remembered up to a bounded number of words."""

    def __init__(self, model: ToxicityModel, remember: int = 1_000_000):
        super().__init__()
        self.model, self.remember = model, remember

    def __missing__(self, word: str) -> float:
        if len(self) > self.remember:
            self.clear()
        grams, weight = word_grams(word), self.model.weight
        self[word] = value = fsum(weight[g] for g in grams & weight.keys()) / len(grams)  # any order, one result
        return value

    def score(self, text: str) -> float:
        """Probability of the toxic class."""
        words = WORD.findall(text.lower()) or [""]
        return float(1 / (1 + np.exp(-np.clip(sum(map(self.__getitem__, words)) / len(words) + self.model.bias, -50, 50))))


def fit_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 label_col: str = "toxic", max_rows: int = 3000, max_bytes: int = 16384) -> ToxicityModel:
    """Train on at most ``max_rows`` labelled texts of up to ``max_bytes`` bytes, picked by a hash of the id.

    Rows without a text or a label are not used.  Without any usable row the
    model gives every text the same score.
    """
    picked = (labels.where(F.col(label_col).isNotNull()).select(F.col(id_col), F.col(label_col).cast("int").alias("_toxic"))
              .orderBy(F.xxhash64(F.col(id_col).cast("string")), id_col).limit(max_rows))
    rows = (docs.select(id_col, F.col(text_col).alias("_text")).where(F.octet_length("_text") <= max_bytes)
            .join(picked, id_col).orderBy(id_col).select("_text", "_toxic").collect())
    if not rows:
        return ToxicityModel({}, 0.0)
    return train([r["_text"] for r in rows], [r["_toxic"] for r in rows])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text",
                   threshold: float = 0.3) -> DataFrame:
    """The id, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on) of every text.

    Null and empty texts get the score of a text without known words.  Every input
    row gives one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # one number for each of 4,096 n-grams at most

    def run(batches):
        scorer = Scorer(shared.value)
        for batch in batches:
            scores = [scorer.score(t.as_py() or "") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], [id_col, "score"])

    rows = docs.select(F.col(id_col), F.col(text_col).alias("_text"))
    scored = rows.mapInArrow(run, T.StructType([rows.schema[0], T.StructField("score", T.DoubleType())]))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
