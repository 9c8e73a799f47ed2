"""Language of whole texts by a bidirectional gated recurrent network over bytes.

The network reads windows of bytes from both ends and gives every position a
probability for each language; a document gets the mean over all its positions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.common import Adam, id_fold, labelled_sample, sample_pieces, schema_with, table

PAD = 256
UNITS = 8
# Training documents per language, and the characters read from each.
SAMPLE_PER_LANGUAGE = 400
SAMPLE_CHARS = 400
UNKNOWN = "und"


class LanguageNet:
    """Two gated recurrent layers, one for each direction, and a softmax at every position."""

    def __init__(self, languages: list[str], seed: int = 7):
        rng = np.random.default_rng(seed)
        self.languages = languages
        small = lambda *shape: (0.3 * rng.standard_normal(shape)).astype(np.float32)
        self.params = {"bytes": small(3, 2 * (PAD + 1), UNITS), "hidden": small(3, 2, UNITS, UNITS),
                       "out": small(2, UNITS, len(languages)), "bias": np.zeros(len(languages), np.float32)}

    @staticmethod
    def _both_ways(windows: np.ndarray) -> np.ndarray:
        """Symbols by step, direction and window; the backward layer has its own rows of the byte table."""
        return np.stack([windows.T, windows.T[::-1] + (PAD + 1)], axis=1)

    def _run(self, symbols: np.ndarray, keep: list | None = None) -> np.ndarray:
        """Hidden states by step, direction, window and unit; ``keep`` gathers what the backward pass needs.

        The first axis of the byte table and of the hidden weights is the part of
        the unit they feed: reset gate, update gate, new state.
        """
        states = np.empty((*symbols.shape, UNITS), np.float32)
        h = np.zeros(states.shape[1:], np.float32)
        for t, now in enumerate(symbols):
            given = np.take(self.params["bytes"], now, axis=1)
            own = h @ self.params["hidden"]
            gates = given[:2]
            gates += own[:2]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            new = own[2] * gates[0]
            new += given[2]
            np.tanh(new, out=new)
            if keep is not None:
                keep.append((h, gates[0], gates[1], new, own[2]))
            h = np.subtract(h, new, out=states[t])
            h *= gates[1]
            h += new
        return states

    def _positions(self, states: np.ndarray) -> np.ndarray:
        """Probabilities by position, window and language."""
        logits = states[:, 0] @ self.params["out"][0] + states[::-1, 1] @ self.params["out"][1] + self.params["bias"]
        odds = np.exp(logits - logits.max(axis=-1, keepdims=True))
        return odds / odds.sum(axis=-1, keepdims=True)

    def label(self, windows: np.ndarray) -> np.ndarray:
        """Language probabilities of every byte of every window (position, window, language)."""
        return self._positions(self._run(self._both_ways(windows)))

    def gradients(self, windows: np.ndarray, target: np.ndarray) -> tuple[float, dict]:
        """Mean loss over positions and its gradients, by backpropagation through time."""
        symbols, kept = self._both_ways(windows), []
        states = self._run(symbols, kept)
        odds = self._positions(states)
        rows = np.arange(len(target))
        loss = -np.log(odds[:, rows, target] + 1e-9).mean()
        error = odds / (odds.shape[0] * odds.shape[1])
        error[:, rows, target] -= 1 / (odds.shape[0] * odds.shape[1])
        out, hidden = self.params["out"], self.params["hidden"]
        grads = {"bias": error.sum((0, 1)), "out": np.stack([np.einsum("tbh,tbl->hl", states[:, 0], error),
                                                            np.einsum("tbh,tbl->hl", states[::-1, 1], error)])}
        into = np.stack([error @ out[0].T, error[::-1] @ out[1].T], axis=1)
        given = np.empty((3, *symbols.shape, UNITS), np.float32)
        d_hidden, back = np.zeros_like(hidden), np.zeros(states.shape[1:], np.float32)
        for t in range(len(symbols) - 1, -1, -1):
            h, reset, stay, new, own_new = kept[t]
            back = back + into[t]
            d_new = back * (1 - stay) * (1 - new * new)
            given[:, t] = d_new * own_new * reset * (1 - reset), back * (h - new) * stay * (1 - stay), d_new
            own = np.stack([given[0, t], given[1, t], d_new * reset])
            d_hidden += h.transpose(0, 2, 1) @ own
            back = back * stay + (own @ hidden.transpose(0, 1, 3, 2)).sum(axis=0)
        d_bytes = np.zeros_like(self.params["bytes"])
        for part in range(3):
            np.add.at(d_bytes[part], symbols.ravel(), given[part].reshape(-1, UNITS))
        return float(loss), grads | {"hidden": d_hidden, "bytes": d_bytes}

    def fit(self, texts: list[bytes], target: np.ndarray, steps: int = 260, batch: int = 192, length: int = 64, seed: int = 3) -> None:
        rng, adam = np.random.default_rng(seed), Adam(self.params, 0.02)
        usable = np.array([i for i, t in enumerate(texts) if t], int)
        for step in range(steps if len(usable) else 0):
            adam.rate = 0.02 * (1 - step / steps) + 0.001
            chosen = rng.choice(usable, batch)
            windows = np.full((batch, length), PAD, np.int64)
            for row, i in enumerate(chosen):
                at = rng.integers(0, max(1, len(texts[i]) - length + 1))
                piece = np.frombuffer(texts[i][at:at + length], np.uint8)
                windows[row, :len(piece)] = piece
            adam.step(self.gradients(windows, target[chosen])[1])


def _windows(text: bytes, length: int, most: int) -> Iterator[np.ndarray]:
    """All bytes of a text in windows of one length, at most so many at a time; the last ones may overlap."""
    data = np.frombuffer(text, np.uint8)
    if len(data) <= length:
        yield np.concatenate([data, np.full(length - len(data), PAD)])[None].astype(np.int64)
        return
    starts = np.linspace(0, len(data) - length, -(-len(data) // length)).astype(np.int64)
    for i in range(0, len(starts), most):
        yield data[starts[i:i + most, None] + np.arange(length)].astype(np.int64)


def pool(net: LanguageNet, texts: list[bytes], length: int = 192, batch: int = 768) -> np.ndarray:
    """Mean language probabilities of each text over all its positions."""
    total = np.zeros((len(texts), len(net.languages)))
    held: list[np.ndarray] = []
    owners: list[np.ndarray] = []

    def flush() -> None:
        if held:
            windows, owner = np.concatenate(held), np.concatenate(owners)
            odds = net.label(windows)
            real = (windows.T != PAD)[..., None]
            np.add.at(total, owner, (odds * real).sum(axis=0) / np.maximum(real.sum(axis=0), 1))
            held.clear(), owners.clear()

    for i, text in enumerate(texts):
        for part in _windows(text, length, batch) if text else ():
            held.append(part)
            owners.append(np.full(len(part), i))
            if sum(map(len, held)) >= batch:
                flush()
    flush()
    return total / np.maximum(total.sum(axis=1, keepdims=True), 1e-12)


def fit_language_net(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageNet | None:
    """Train on a bounded sample of rows with text and ``lang``; None if there are no such rows."""
    chosen = labelled_sample(docs.where("text is not null"), "lang", per_language)
    rows = sorted((r["lang"], r["doc_id"], r["pieces"][0]) for r in sample_pieces(docs, chosen, 1, SAMPLE_CHARS).collect())
    if not rows:
        return None
    languages = sorted({r[0] for r in rows})
    net = LanguageNet(languages)
    net.fit([r[2].encode() for r in rows], np.array([languages.index(r[0]) for r in rows]))
    return net


def identify_languages(docs: DataFrame, net: LanguageNet | None, text: str = "text") -> DataFrame:
    """Append ``lang_pred`` and ``score`` (probability of that language) to each row.

    A text that is null or has no letter, and any text without a trained net, gets
    ``und`` with score 0. Texts are read whole. Columns of those two names are replaced.
    """
    kept = [c for c in docs.columns if c not in ("lang_pred", "score")]
    model = docs.sparkSession.sparkContext.broadcast(net)
    letter = regex.compile(r"\p{L}")

    def run(batches):
        net = model.value
        for whole in batches:
            for at in range(0, whole.num_rows, 1000):
                batch = whole.slice(at, 1000)
                texts = [t if net and t and letter.search(t) else "" for t in batch.column(text).to_pylist()]
                odds = pool(net, [t.encode() for t in texts]) if net else np.zeros((len(texts), 1))
                names = [net.languages[k] if t else UNKNOWN for t, k in zip(texts, odds.argmax(axis=1), strict=True)]
                scores = np.where([bool(t) for t in texts], odds.max(axis=1).clip(0, 1), 0.0)
                yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), pa.array(names, pa.string()), pa.array(scores)],
                                                 [*kept, "lang_pred", "score"])

    return docs.select(*docs.columns).mapInArrow(run, schema_with(docs.select(*kept), "lang_pred string, score double"))


def language_query(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, sf_dir, "documents").select("doc_id", "text", "lang")
    fold = id_fold(5)
    found = identify_languages(docs.select("doc_id", "text"), fit_language_net(docs.where(fold != 0)))
    return found.select("doc_id", (fold == 0).alias("held_out"), "lang_pred", "score")
