"""Identify the language of documents with a bidirectional recurrent network over bytes.

A text is read in windows of ``WINDOW`` bytes.  In each window one gated recurrent
layer reads forwards and one backwards, and both together give every byte
position a probability for each language.  A document's probabilities are the
means over all positions of its whole text.

The network is trained here, by backpropagation through time, in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 64
#: Windows that go through the network together.
BATCH = 2048


def windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as rows of ``WINDOW`` bytes, padded with zeros, and the first row of each text."""
    rows = np.array([max(1, -(-len(t) // WINDOW)) for t in texts], dtype=np.int64)
    padded = b"".join(t.ljust(n * WINDOW, b"\0") for t, n in zip(texts, rows.tolist()))
    return np.frombuffer(padded, np.uint8).reshape(-1, WINDOW), np.cumsum(rows) - rows


@dataclass
class ByteTagger:
    """One recurrent layer that reads forwards and one that reads backwards, on the first axis of the weights.

    Windows lie on the last axis of all values.  Gates follow each other: reset,
    update, candidate.
    """

    languages: list[str]
    bytes_in: np.ndarray    # 2 x 3 hidden x 256: what a byte adds to the gates
    recurrent: np.ndarray   # 2 x 3 hidden x hidden
    out: np.ndarray         # 2 x languages x hidden
    bias: np.ndarray        # languages

    @classmethod
    def untrained(cls, languages: list[str], hidden: int, seed: int) -> ByteTagger:
        draw = lambda *shape: np.random.default_rng([seed, *shape]).normal(0, 0.3, shape).astype(np.float32)
        return cls(languages, draw(2, 3 * hidden, 256), draw(2, 3 * hidden, hidden), draw(2, len(languages), hidden),
                   np.zeros(len(languages), np.float32))

    def read(self, layer: int, rows: np.ndarray, kept: list | None = None) -> Iterator[np.ndarray]:
        """The layer's state after each byte of the position x window matrix ``rows``.  ``kept`` collects values for training."""
        hidden = self.recurrent.shape[2]
        state = np.zeros((hidden, rows.shape[1]), np.float32)
        for seen in rows:
            read = np.take(self.bytes_in[layer], seen, axis=1, mode="clip")
            inner = self.recurrent[layer] @ state
            gates = np.add(read[:2 * hidden], inner[:2 * hidden])
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            reset, update, inner = gates[:hidden], gates[hidden:], inner[2 * hidden:]
            candidate = reset * inner
            candidate += read[2 * hidden:]
            np.tanh(candidate, out=candidate)
            before, state = state, state - candidate
            state *= update
            state += candidate
            if kept is not None:
                kept.append((before, state, reset, update, candidate, inner))
            yield state

    def position_probabilities(self, rows: np.ndarray, kept: tuple[list, list] | None = None) -> np.ndarray:
        """Position x language x window, for a window x position matrix of bytes."""
        ordered = np.ascontiguousarray(rows.T)
        scores = np.empty((len(ordered), len(self.languages), len(rows)), np.float32)
        for i, state in enumerate(self.read(0, ordered, kept and kept[0])):
            np.matmul(self.out[0], state, out=scores[i])
        for i, state in enumerate(self.read(1, ordered[::-1], kept and kept[1])):
            total = scores[-1 - i]
            total += self.out[1] @ state
            total += self.bias[:, None]
            np.exp(total, out=total)  # states lie within -1 and 1, so scores stay small
            total /= total.sum(axis=0)
        return scores

    def gradients(self, rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the mean loss over all positions that hold a byte."""
        kept: tuple[list, list] = ([], [])
        wrong = self.position_probabilities(rows, kept)
        wrong[:, labels, np.arange(len(rows))] -= 1
        filled = (rows.T > 0)[:, None]
        wrong *= filled / max(1, filled.sum())
        d_bytes, d_recurrent, d_out = (np.zeros_like(w) for w in (self.bytes_in, self.recurrent, self.out))
        for layer, ordered, errors in ((0, rows.T, wrong), (1, rows.T[::-1], wrong[::-1])):
            d_read = np.empty((len(ordered), len(rows), self.bytes_in.shape[1]), np.float32)
            d_state = np.zeros_like(kept[layer][0][0])
            for i in range(len(ordered) - 1, -1, -1):
                before, state, reset, update, candidate, inner = kept[layer][i]
                d_out[layer] += errors[i] @ state.T
                d_state += self.out[layer].T @ errors[i]
                d_candidate = d_state * (1 - update) * (1 - candidate ** 2)
                d_reset = d_candidate * inner * 2 * reset * (1 - reset)
                d_update = d_state * (before - candidate) * 2 * update * (1 - update)
                d_read[i] = np.concatenate([d_reset, d_update, d_candidate]).T
                d_gates = np.concatenate([d_reset, d_update, d_candidate * reset])
                d_recurrent[layer] += d_gates @ before.T
                d_state = d_state * update + self.recurrent[layer].T @ d_gates
            by_byte = np.argsort(ordered, axis=None, kind="stable")
            present, first = np.unique(ordered.ravel()[by_byte], return_index=True)
            d_bytes[layer][:, present] = np.add.reduceat(d_read.reshape(-1, d_read.shape[2])[by_byte], first).T
        return [d_bytes, d_recurrent, d_out, wrong.sum(axis=(0, 2))]

    def document_probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Document x language; an empty text gets equal probabilities."""
        rows, first = windows(texts)
        sums = np.concatenate([
            np.einsum("tlw,wt->wl", self.position_probabilities(part), (part > 0).astype(np.float32))
            for part in (rows[i:i + BATCH] for i in range(0, len(rows), BATCH))])
        totals = np.add.reduceat(sums.astype(np.float64), first) + 1e-9
        return totals / totals.sum(axis=1, keepdims=True)


def train(texts: list[bytes], labels: list[str], hidden: int = 6, steps: int = 400, batch: int = 512, seed: int = 7) -> ByteTagger:
    """Fit a tagger on windows drawn evenly over languages and from anywhere in the texts."""
    languages = sorted(set(labels))
    tagger = ByteTagger.untrained(languages, hidden, seed)
    rows, first = windows(texts)
    label = np.repeat([languages.index(x) for x in labels], np.diff([*first, len(rows)]))
    members = [np.flatnonzero(label == i) for i in range(len(languages))]
    draw = np.random.default_rng(seed)
    weights = [tagger.bytes_in, tagger.recurrent, tagger.out, tagger.bias]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        chosen = np.concatenate([draw.choice(m, batch // len(members) + 1) for m in members])
        rate = 0.02 * (1 - (step - 1) / steps)
        for w, m, s, gradient in zip(weights, mean, square, tagger.gradients(rows[chosen], label[chosen])):
            m += 0.1 * (gradient - m)
            s += 0.01 * (gradient ** 2 - s)
            w -= rate * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.99 ** step)) + 1e-8)
    return tagger


def train_on_documents(docs: DataFrame, usable: Column, max_documents: int = 2000) -> ByteTagger | None:
    """Train on at most ``max_documents`` whole texts with a language, chosen by hash, for which ``usable`` holds.

    Of rows that repeat a doc_id one counts, whichever text and language come first by hash.

    Without any such document there is nothing to learn and the result is None.
    """
    rows = (docs.where(usable & F.col("lang").isNotNull() & (F.length("text") > 0))
            .select(F.xxhash64("doc_id").alias("_order"), "doc_id"))
    chosen = F.broadcast(rows.orderBy("_order", "doc_id").limit(max_documents).select("doc_id").distinct())
    sample = (docs.where(usable & F.col("lang").isNotNull() & (F.length("text") > 0)).join(chosen, "doc_id")
              .groupBy("doc_id").agg(F.min_by(F.struct("lang", F.col("text").cast("binary").alias("text")), F.xxhash64("text", "lang")).alias("row"))
              .select("row.*").collect())
    sample.sort(key=lambda r: (r["lang"], r["text"]))
    return train([bytes(r["text"]) for r in sample], [r["lang"] for r in sample]) if sample else None


def predict_languages(docs: DataFrame, tagger: ByteTagger | None) -> DataFrame:
    """One row per document row: doc_id, lang_pred and score, the mean probability of that language.

    Texts that are null or have no letter get ``und`` with score 0, and so does every
    text if there is no tagger.  Repeated rows stay repeated; no documents give an
    empty result; other columns are ignored.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            known = [i for i, t in enumerate(texts) if tagger and t and any(map(str.isalpha, t))]
            names, scores = ["und"] * len(texts), [0.0] * len(texts)
            if known:
                found = tagger.document_probabilities([texts[i].encode() for i in known])
                for i, best, score in zip(known, found.argmax(axis=1), found.max(axis=1)):
                    names[i], scores[i] = tagger.languages[best], min(1.0, float(score))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["doc_id", "lang_pred", "score"])

    rows = docs.select("doc_id", "text")
    return rows.mapInArrow(predict, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double")
