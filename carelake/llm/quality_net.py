"""Quality of whole texts by a convolutional network over bytes.

Filters slide over overlapping chunks that cover the text. Each chunk keeps the
strongest answer of every filter; their means over the chunks give one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import Adam, id_fold, labelled_sample, sample_pieces, schema_with, table

WIDTH = 5
FILTERS = 8
CHUNK = 256
OVERLAP = 32
# How far back a byte looks for the four bytes that end with it.
ECHO = range(2, 25)
SYMBOLS = 513
PAD = 512
# Training documents for each label, and the stretches read from each.
SAMPLE_PER_LABEL = 1500
SAMPLE_PIECES = 4


def symbols(text: bytes) -> np.ndarray:
    """Input symbol of every byte: the byte, plus 256 where the last four bytes also stood shortly before."""
    data = np.frombuffer(text, np.uint8)
    out = data.astype(np.int16)
    if len(data) > 5:
        wide = data.astype(np.uint32)
        four = wide[3:] | wide[2:-1] << 8 | wide[1:-2] << 16 | wide[:-3] << 24
        echo = np.zeros(len(four), bool)
        for back in ECHO:
            if back < len(four):
                echo[back:] |= four[back:] == four[:-back]
        out[3:] += 256 * echo.astype(np.int16)
    return out


def chunks(text: bytes, most: int = 128) -> Iterator[np.ndarray]:
    """Overlapping chunks of a text's symbols, at most so many at a time; a short text is padded."""
    step, long = CHUNK - OVERLAP, most * (CHUNK - OVERLAP)
    for at in range(0, max(1, len(text) - OVERLAP), long):
        data = symbols(text[max(0, at - 32):at + long + OVERLAP])[min(at, 32):]
        if len(data) <= CHUNK:
            yield np.concatenate([data, np.full(CHUNK - len(data), PAD, np.int16)])[None]
        else:
            starts = np.minimum(np.arange(0, len(data) - OVERLAP, step), len(data) - CHUNK)
            yield data[starts[:, None] + np.arange(CHUNK)]


class QualityNet:
    """One layer of filters, max-pooled by chunk, and a logistic unit over their means."""

    def __init__(self, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.params = {"filters": (0.1 * rng.standard_normal((WIDTH, SYMBOLS, FILTERS))).astype(np.float32),
                       "weights": rng.standard_normal(FILTERS).astype(np.float32), "bias": np.zeros(1, np.float32)}

    def answers(self, batch: np.ndarray) -> np.ndarray:
        """Answer of each filter at each position of each chunk."""
        filters, n = self.params["filters"], CHUNK - WIDTH + 1
        total = np.take(filters[0], batch[:, :n], axis=0)
        for k in range(1, WIDTH):
            total += np.take(filters[k], batch[:, k:k + n], axis=0)
        return total

    def pooled(self, batch: np.ndarray) -> np.ndarray:
        return np.tanh(self.answers(batch).max(axis=1))

    def score(self, text: bytes) -> float:
        total, n = np.zeros(FILTERS), 0
        for batch in chunks(text):
            total += self.pooled(batch).sum(axis=0)
            n += len(batch)
        return float(1 / (1 + np.exp(-(total / n @ self.params["weights"] + self.params["bias"][0]))))

    def fit(self, docs: list[np.ndarray], target: np.ndarray, steps: int = 500, batch: int = 48, seed: int = 5) -> None:
        """``docs``: chunks of each document."""
        rng, adam = np.random.default_rng(seed), Adam(self.params, 0.02)
        classes = [c for c in (np.flatnonzero(target == v) for v in (0, 1)) if len(c)]
        for step in range(steps if classes else 0):
            adam.rate = 0.02 * (1 - step / steps) + 0.001
            chosen = np.concatenate([rng.choice(c, batch // len(classes)) for c in classes])
            parts = np.concatenate([docs[i] for i in chosen])
            owner = np.repeat(np.arange(len(chosen)), [len(docs[i]) for i in chosen])
            answers = self.answers(parts)
            best = answers.argmax(axis=1)
            pooled = np.tanh(np.take_along_axis(answers, best[:, None], axis=1)[:, 0])
            sizes = np.bincount(owner)[:, None]
            means = np.zeros((len(chosen), FILTERS))
            np.add.at(means, owner, pooled)
            means /= sizes
            odds = 1 / (1 + np.exp(-(means @ self.params["weights"] + self.params["bias"])))
            error = (odds - target[chosen]) / len(chosen)
            back = ((error[:, None] * self.params["weights"] / sizes)[owner] * (1 - pooled ** 2)).astype(np.float32)
            d_filters = 1e-5 * self.params["filters"]
            for k in range(WIDTH):
                np.add.at(d_filters[k], (np.take_along_axis(parts, best + k, axis=1), np.arange(FILTERS)), back)
            adam.step({"filters": d_filters, "weights": error @ means, "bias": error.sum(keepdims=True)})


def fit_quality_net(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> QualityNet:
    """Train on a bounded sample of the rows in ``labels`` (doc_id, quality 0 or 1)."""
    chosen = labelled_sample(labels.where("quality in (0, 1)"), "quality", per_label)
    rows = sorted((r["doc_id"], r["quality"], r["pieces"]) for r in
                  sample_pieces(docs, chosen, SAMPLE_PIECES, CHUNK).collect())
    net = QualityNet()
    net.fit([np.concatenate([next(chunks(p.encode()))[:1] for p in dict.fromkeys(r[2])]) for r in rows], np.array([r[1] for r in rows]))
    return net


def score_quality(docs: DataFrame, net: QualityNet, text: str = "text") -> DataFrame:
    """Append ``score`` (0 to 1, higher is better) to each row; a null text counts as empty.

    Texts are read whole. A column named ``score`` is replaced.
    """
    kept = [c for c in docs.columns if c != "score"]
    model = docs.sparkSession.sparkContext.broadcast(net)

    def run(batches):
        for batch in batches:
            scores = [model.value.score((t.as_py() or "").encode()) for t in batch.column(text)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(scores, pa.float64())], [*kept, "score"])

    return docs.mapInArrow(run, schema_with(docs.select(*kept), "score double"))


def quality_query(spark: SparkSession, sf_dir: str, accept: float = 0.7) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text")
    fold = id_fold(4)
    scored = score_quality(docs, fit_quality_net(docs, table(spark, sf_dir, "labels").where(fold != 2)))
    return scored.select("doc_id", (fold == 2).alias("held_out"), "score", (F.col("score") >= accept).cast("int").alias("predicted"))
