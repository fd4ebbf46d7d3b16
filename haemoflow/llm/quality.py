"""A quality classifier that learns from whole-document labels: attention-based multiple-instance learning.

A document is a bag of passages.  Each passage is described by the signs it is
made of, encoded by a small network, and weighted by gated attention; the
weighted mean of its passages represents the document and gives its score.  The
weights of the attention are learnt from document labels alone, so a long
document with one bad passage can still be told from a clean one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haemoflow.llm.support import chunks, flat_bytes, lean_batches

PASSAGE = 1024  # bytes
SIGNS = 128  # ASCII codes; all other bytes share the last
_KINDS = np.full(256, 6, np.int64)  # of bytes: 0 lower case, 1 upper case, 2 digit, 3 blank, 4 line end, 5 . and ,, 6 other, 7 not ASCII
for _kind, _members in enumerate(("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\r\n", ".,")):
    _KINDS[[ord(c) for c in _members]] = _kind
_KINDS[128:] = 7
FEATURES = SIGNS + 64 + 2


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A row for each passage, and the number of passages of each text (1 at least).

    The features are the shares of single signs and of pairs of kinds of signs,
    the share of distinct pairs of neighbouring bytes, and the length.
    """
    data, ends = flat_bytes(texts)
    size = np.diff(ends)
    passages = np.maximum(1, -(-size // PASSAGE))
    first = np.cumsum(passages) - passages
    n = int(passages.sum())
    doc = np.repeat(np.arange(len(size)), size)
    passage = first[doc] + (np.arange(len(data)) - ends[:-1][doc]) // PASSAGE
    signs = np.bincount(passage * SIGNS + np.minimum(data, SIGNS - 1), minlength=n * SIGNS).reshape(n, SIGNS)
    kind = _KINDS[data]
    inside = passage[1:] == passage[:-1]
    pair = (passage[:-1] * 64 + kind[:-1] * 8 + kind[1:])[inside]
    pairs = np.bincount(pair, minlength=n * 64).reshape(n, 64)
    neighbours = (passage[:-1] * 4096 + (data[:-1].astype(np.int64) * 31 + data[1:]) % 4096)[inside]
    seen = np.zeros(n * 4096, bool)
    seen[neighbours] = True
    length = signs.sum(1, keepdims=True)
    least = np.maximum(length, 1)
    out = np.hstack([np.sqrt(signs / least), np.sqrt(pairs / least), seen.reshape(n, 4096).sum(1, keepdims=True) / least, np.log1p(length) / 7])
    return out.astype(np.float32), passages


@dataclass
class AttentionModel:
    """Weights of the passage encoder (w, b), of the gated attention (v, u, a) and of the scorer (c, d)."""

    w: np.ndarray
    b: np.ndarray
    v: np.ndarray
    u: np.ndarray
    a: np.ndarray
    c: np.ndarray
    d: np.ndarray

    @classmethod
    def start(cls, features: int, hidden: int, seed: int) -> AttentionModel:
        rng = np.random.default_rng(seed)
        draw = lambda *s: rng.normal(0, s[0] ** -0.5, s)
        return cls(draw(features, hidden), np.zeros(hidden), draw(hidden, 16), draw(hidden, 16), draw(16), draw(hidden), np.zeros(1))

    def forward(self, x: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The score of each document, and what ``gradients`` needs."""
        first = np.cumsum(passages) - passages
        doc = np.repeat(np.arange(len(passages)), passages)
        h = np.tanh(x @ self.w + self.b)
        t, g = np.tanh(h @ self.v), 1 / (1 + np.exp(-(h @ self.u)))
        e = (t * g) @ self.a
        e = np.exp(e - np.maximum.reduceat(e, first)[doc])
        weight = e / np.add.reduceat(e, first)[doc]
        z = np.add.reduceat(h * weight[:, None], first)
        score = 1 / (1 + np.exp(-np.clip(z @ self.c + self.d, -50, 50)))
        return score, (x, first, doc, h, t, g, weight, z)

    def gradients(self, kept: tuple, error: np.ndarray) -> list[np.ndarray]:
        """Of the log loss by each weight; ``error`` is score minus label, weighted."""
        x, first, doc, h, t, g, weight, z = kept
        dz = error[:, None] * self.c
        dh = weight[:, None] * dz[doc]
        dw = (h * dz[doc]).sum(1)
        de = weight * (dw - np.add.reduceat(weight * dw, first)[doc])
        dt, dg = de[:, None] * self.a * g * (1 - t * t), de[:, None] * self.a * t * g * (1 - g)
        dh += dt @ self.v.T + dg @ self.u.T
        dh *= 1 - h * h
        return [x.T @ dh, dh.sum(0), h.T @ dt, h.T @ dg, (t * g).T @ de, z.T @ error, error.sum(keepdims=True)]

    def fit(self, x: np.ndarray, passages: np.ndarray, labels: np.ndarray, epochs: int, seed: int, rate: float = 0.01) -> AttentionModel:
        """Adam over small batches; both classes count alike in sum."""
        weights = [self.w, self.b, self.v, self.u, self.a, self.c, self.d]
        first = np.cumsum(passages) - passages
        share = np.clip(labels.mean(), 1e-6, 1 - 1e-6)
        of_class = np.where(labels == 1, 0.5 / share, 0.5 / (1 - share))
        m, s, step = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights], 0
        rng = np.random.default_rng(seed)
        for _ in range(epochs):
            order = rng.permutation(len(labels))
            for at in range(0, len(order), 128):
                docs = order[at : at + 128]
                rows = np.concatenate([np.arange(first[i], first[i] + passages[i]) for i in docs])
                score, kept = self.forward(x[rows], passages[docs])
                step += 1
                for i, grad in enumerate(self.gradients(kept, (score - labels[docs]) * of_class[docs] / len(docs))):
                    grad = grad + 1e-4 * weights[i]
                    m[i] = 0.9 * m[i] + 0.1 * grad
                    s[i] = 0.999 * s[i] + 0.001 * grad**2
                    weights[i] -= rate * (m[i] / (1 - 0.9**step)) / (np.sqrt(s[i] / (1 - 0.999**step)) + 1e-8)
        return self


def held_out(key: str) -> F.Column:
    """The third of all documents whose labels no model learns from."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 3 == 1, F.lit(False))


def train(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    key: str = "doc_id",
    text: str = "text",
    sample: int = 4000,
    most_passages: int = 64,
    epochs: int = 12,
    seed: int = 7,
) -> AttentionModel | None:
    """Fit a model to ``sample`` labelled documents, drawn by a seeded hash, half of each label where there are enough.

    Rows held out for tests and rows with a null key or label are no part of
    the sample.  Of a text with more than ``most_passages`` passages the model
    learns from that many, drawn by the seed.  Both bounds keep what reaches the
    Spark driver at a fixed size.  None if fewer than two labels are found.
    """
    known = labels.where(F.col(label).isin(0, 1) & ~held_out(key)).groupBy(key).agg(F.min(label).cast("int").alias("_label"))
    draw = lambda x: known.where(F.col("_label") == x).orderBy(F.xxhash64(F.lit(seed), F.col(key)), key).limit(sample // 2)
    chosen = docs.select(key, text).join(F.broadcast(draw(0).union(draw(1))), key)

    def drawn(bag: np.ndarray) -> np.ndarray:
        if len(bag) <= most_passages:
            return bag
        return bag[np.sort(np.random.default_rng([seed, len(bag)]).choice(len(bag), most_passages, replace=False))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            x, passages = passage_features(batch.column(text))
            ends = np.r_[0, np.cumsum(passages)]
            raw = [drawn(x[a:b]).astype(np.float16).tobytes() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column(key), batch.column("_label"), pa.array(raw, pa.binary())], names=["k", "y", "x"])

    kind = docs.schema[key].dataType.simpleString()
    rows = sorted(chosen.mapInArrow(run, f"k {kind}, y int, x binary").collect())
    y = np.array([r.y for r in rows], float)
    if len(set(y)) < 2:
        return None
    bags = [np.frombuffer(r.x, np.float16).reshape(-1, FEATURES) for r in rows]
    x, passages = np.concatenate(bags).astype(np.float64), np.array([len(b) for b in bags])
    return AttentionModel.start(FEATURES, 32, seed).fit(x, passages, y, epochs, seed)


def score(docs: DataFrame, model: AttentionModel | None, text: str = "text", name: str = "score") -> DataFrame:
    """Add the chance, 0 to 1, that a document is of good quality; other columns pass through.

    An input column called ``name`` is replaced.  A null text scores as an empty one.  Without a model every score is 0.5.
    """
    lean_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches, text):
            if sent.value is None:
                out = np.full(batch.num_rows, 0.5)
            else:
                out, _ = sent.value.forward(*passage_features(batch.column(text)))
            others = [c for c in batch.schema.names if c != name]
            yield pa.RecordBatch.from_arrays([*map(batch.column, others), pa.array(out, pa.float64())], names=[*others, name])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != name)
    return docs.mapInArrow(run, f"{schema}, `{name}` double")
