"""A byte-level convolutional quality classifier in numpy.

A text's UTF-8 bytes are embedded and read in chunks of eight bytes that overlap by half, so every byte of
the document is seen twice. Learned filters respond to each chunk, each filter's strongest response over
the whole document is kept, and a logistic unit combines these into one probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchworks.llm.samples import hash_sample

STRIDE = 4  # bytes between chunk starts; a chunk is two strides long
DEPTH = 8  # numbers that stand for a byte
SEGMENT = 1 << 19  # bytes convolved at once, which bounds memory for any document length


class ByteConvNet:
    """``fit`` learns from texts and 0/1 labels; ``predict`` gives the probability of label 1."""

    def __init__(self, filters: int = 48, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.weights = {
            "bytes": rng.normal(0, 0.5, (256, DEPTH)),
            "left": rng.normal(0, 0.2, (STRIDE * DEPTH, filters)),
            "right": rng.normal(0, 0.2, (STRIDE * DEPTH, filters)),
            "shift": np.zeros(filters),
            "mix": rng.normal(0, 0.1, filters),
            "level": np.zeros(1),
        }
        self.weights = {k: v.astype(np.float32) for k, v in self.weights.items()}

    @staticmethod
    def _rows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All texts as rows of ``STRIDE`` bytes, each followed by a row of zeros, with first and last row."""
        sizes = np.array([max(1, -(-len(t) // STRIDE)) for t in texts])
        ends = np.cumsum(sizes + 1) - 1
        padded = b"".join(t.ljust((n + 1) * STRIDE, b"\0") for t, n in zip(texts, sizes.tolist(), strict=True))
        return np.frombuffer(padded, np.uint8).reshape(-1, STRIDE), ends - sizes, ends

    def _responses(self, rows: np.ndarray) -> np.ndarray:
        """Each filter's response to the chunk that starts at each row but the last."""
        w = self.weights
        embedded = w["bytes"][rows].reshape(len(rows), -1)
        out = (embedded @ w["left"])[:-1]
        out += (embedded @ w["right"])[1:]
        return out

    def _strongest(self, texts: list[bytes], goes_on: list[bool]) -> np.ndarray:
        """The strongest response of each filter over each text.

        The last chunk of a text is filled up with zeros. One that goes on in the next piece has no such chunk.
        """
        rows, starts, ends = self._rows(texts)
        out = self._responses(rows)
        edges = np.column_stack([starts, ends - goes_on]).ravel()
        return np.maximum.reduceat(out, edges[edges < len(out)])[::2]

    def predict(self, texts: list[bytes]) -> np.ndarray:
        """Probability of label 1 for each text; every byte of it is read."""
        best = np.full((len(texts), len(self.weights["mix"])), -np.inf, np.float32)
        group: list[tuple[int, bytes, bool]] = []
        held = 0

        def reduce_group() -> None:
            places, pieces, goes_on = zip(*group, strict=True)
            np.maximum.at(best, list(places), self._strongest(pieces, goes_on))

        for i, text in enumerate(texts):
            # The pieces of a long text overlap by a stride, so no chunk is lost between them.
            for at in range(0, max(1, len(text) - STRIDE), SEGMENT):
                end = at + SEGMENT + STRIDE
                group.append((i, text[at:end], end < len(text)))
                held += len(group[-1][1])
                if held >= SEGMENT:
                    reduce_group()
                    group, held = [], 0
        if group:
            reduce_group()
        w = self.weights
        strength = np.maximum(best + w["shift"], 0) @ w["mix"] + w["level"]
        return 1 / (1 + np.exp(-strength.astype(np.float64)))

    def fit(self, texts: list[bytes], labels: np.ndarray, epochs: int = 12, rate: float = 0.01, batch: int = 32) -> None:
        """Adam on the log loss. Only each filter's strongest chunk passes a gradient back."""
        rng, w = np.random.default_rng(0), self.weights
        first = {k: np.zeros_like(v) for k, v in w.items()}
        second = {k: np.zeros_like(v) for k, v in w.items()}
        step, total = 0, epochs * -(-len(texts) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for chosen in np.array_split(order, max(1, len(order) // batch)):
                rows, starts, ends = self._rows([texts[i] for i in chosen])
                out = self._responses(rows)
                at = np.stack([s + out[s:e].argmax(0) for s, e in zip(starts, ends, strict=True)])
                best = np.take_along_axis(out, at, 0) + w["shift"]
                kept = np.maximum(best, 0)
                chance = 1 / (1 + np.exp(-np.clip(kept @ w["mix"] + w["level"], -30, 30)))
                error = (chance - labels[chosen]) / len(chosen)
                back = error[:, None] * w["mix"] * (best > 0)
                left, right = rows[at], rows[at + 1]
                grads = {
                    "mix": error @ kept,
                    "level": error.sum(keepdims=True),
                    "shift": back.sum(0),
                    "left": np.einsum("df,dfk->kf", back, w["bytes"][left].reshape(*at.shape, -1)),
                    "right": np.einsum("df,dfk->kf", back, w["bytes"][right].reshape(*at.shape, -1)),
                    "bytes": np.zeros_like(w["bytes"]),
                }
                for side, codes in (("left", left), ("right", right)):
                    np.add.at(grads["bytes"], codes.ravel(), (back[..., None] * w[side].T).reshape(-1, DEPTH))
                step += 1
                speed = rate * (1 - step / (total + 1))
                for k, g in grads.items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    move = speed * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                    w[k] = (w[k] - move).astype(np.float32)


def train_quality_model(documents: DataFrame, labels: DataFrame, sample_rows: int = 4000) -> ByteConvNet:
    """Fit a model to ``labels.quality`` on about ``sample_rows`` labelled documents, picked by a hash.

    ``labels`` holds the rows that may be learned from. Null labels are skipped, a null text is an empty
    one, and without any labelled document the model stays untrained.
    """
    chosen = labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
    chosen = hash_sample(chosen, "doc_id", sample_rows)
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("text"))
    rows = texts.join(F.broadcast(chosen), "doc_id").collect()  # at most 2 * sample_rows ids are sent
    rows.sort(key=lambda r: (r.doc_id, r.text is not None, bytes(r.text or b""), r.quality))
    model = ByteConvNet()
    if rows:
        model.fit([bytes(r.text or b"") for r in rows], np.array([r.quality for r in rows], np.float32))
    return model


def score_quality(documents: DataFrame, model: ByteConvNet) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document row, read whole; null and empty texts too."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            scores = model.predict([text or b"" for text in rows["text"]])
            yield pd.DataFrame({"doc_id": rows["doc_id"].astype("Int64"), "score": scores})

    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text"))
    return texts.mapInPandas(score, "doc_id long, score double")


def quality_scores(documents: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score all documents with a model that never saw the held-out quarter of the ids."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    scores = score_quality(documents, train_quality_model(documents, labels.where(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
