"""Quality classifier: a small convolutional network over the bytes of a text.

Learned filters slide over overlapping chunks that together cover the whole text.
In each chunk every filter keeps its strongest response (max-pooling), a hidden layer
reads these maxima, and each chunk so gets a vector. The element-wise maximum and mean over
a text's chunks give one probability. Repetition shows as well as odd characters do: where few
different strings occur, few filters respond.

Training takes at most ``TRAINING_TEXTS`` labelled texts of up to ``TRAINING_BYTES`` bytes,
half of each label as far as there are enough, in an order that depends on their ids only.
The weights, some kilobytes, go out with the scoring tasks, which see whole texts; nothing
else is shuffled. Null and empty texts are scored as one blank chunk. Without
labelled texts of both kinds every score is 0.5.
"""

from __future__ import annotations

import logging

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadworthy.llm.batches import map_texts
from roadworthy.llm.storage import in_fold
from roadworthy.sources.tables import read_table

log = logging.getLogger(__name__)

CHUNK = 256
STEP = 224  # chunks overlap by more than a filter's width
WIDTH = 6
STRIDE = 2
CHANNELS = 6
FILTERS = 24
HIDDEN = 12
TRAINING_TEXTS = 2400
TRAINING_BYTES = 6000
PASSES = 8
BATCH = 32
BLANK = 0x20


def chunks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All chunks as rows of bytes, and the first chunk of each text. The last chunk of a text is filled with blanks."""
    counts = [max(1, -(-(len(t) - CHUNK + STEP) // STEP)) for t in texts]
    joined = b"".join(t.ljust((n - 1) * STEP + CHUNK, b" ") for t, n in zip(texts, counts))
    ends = np.cumsum([(n - 1) * STEP + CHUNK for n in counts])
    starts = np.concatenate([e - (n - 1) * STEP - CHUNK + STEP * np.arange(n) for e, n in zip(ends, counts)])
    return np.lib.stride_tricks.sliding_window_view(np.frombuffer(joined, "u1"), CHUNK)[starts], np.cumsum([0, *counts[:-1]])


class ByteFilters:
    """The network's weights, its forward pass and its training by Adam."""

    def __init__(self, seed: int = 7):
        draw = np.random.default_rng(seed)
        normal = lambda *shape, scale: (draw.standard_normal(shape) * scale).astype("f4")
        self.weights = {
            "bytes": normal(256, CHANNELS, scale=0.5),
            "filters": normal(WIDTH * CHANNELS, FILTERS, scale=(WIDTH * CHANNELS) ** -0.5),
            "filter_bias": np.zeros(FILTERS, "f4"),
            "hidden": normal(FILTERS, HIDDEN, scale=FILTERS**-0.5),
            "hidden_bias": np.zeros(HIDDEN, "f4"),
            "out": normal(2 * HIDDEN, scale=0.1),
            "out_bias": np.zeros(1, "f4"),
        }

    def windows(self, data: np.ndarray) -> np.ndarray:
        """(chunks, places, WIDTH * CHANNELS) values under each filter position."""
        values = self.weights["bytes"][data].reshape(len(data), -1)
        return np.lib.stride_tricks.sliding_window_view(values, WIDTH * CHANNELS, axis=1)[:, :: STRIDE * CHANNELS]

    def pooled(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The strongest response of each filter in each chunk, and its place."""
        windows = self.windows(data)
        n, places, width = windows.shape
        responses = (windows.reshape(-1, width) @ self.weights["filters"]).reshape(n, places, FILTERS)
        where = responses.argmax(1)
        return np.take_along_axis(responses, where[:, None], 1)[:, 0] + self.weights["filter_bias"], where

    def head(self, pooled: np.ndarray, first: np.ndarray):
        w = self.weights
        hidden = np.maximum(pooled @ w["hidden"] + w["hidden_bias"], 0)
        counts = np.diff([*first, len(pooled)])[:, None]
        both = np.hstack([np.maximum.reduceat(hidden, first), np.add.reduceat(hidden, first) / counts])
        return hidden, counts, both, 1 / (1 + np.exp(-np.clip(both @ w["out"] + w["out_bias"], -30, 30)))

    def score(self, texts: list[str]) -> list[float]:
        data, first = chunks([t.encode() for t in texts])
        pooled = np.concatenate([self.pooled(data[i : i + 128])[0] for i in range(0, len(data), 128)])
        return self.head(np.tanh(pooled), first)[3].astype("f8").tolist()

    def gradients(self, data: np.ndarray, first: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        pooled, where = self.pooled(data)
        active = np.tanh(pooled)
        hidden, counts, both, score = self.head(active, first)
        error = (score - labels) / len(labels)
        back = error[:, None] * w["out"]
        text_of = np.repeat(np.arange(len(first)), counts[:, 0])
        strongest = hidden == both[text_of, :HIDDEN]
        d_hidden = (back[text_of, :HIDDEN] * strongest + (back[:, HIDDEN:] / counts)[text_of]) * (hidden > 0)
        d_pooled = (d_hidden @ w["hidden"].T) * (1 - active**2)
        # Only the place of the strongest response passes its error on to the filter and the bytes there.
        places = where[:, :, None] * STRIDE + np.arange(WIDTH)
        seen = data[np.arange(len(data))[:, None, None], places]
        under = w["bytes"][seen].reshape(len(data), FILTERS, -1)
        d_bytes = np.zeros_like(w["bytes"])
        np.add.at(d_bytes, seen.ravel(), (d_pooled[:, :, None] * w["filters"].T).reshape(-1, CHANNELS))
        return {
            "bytes": d_bytes,
            "filters": np.einsum("nf,nfk->kf", d_pooled, under),
            "filter_bias": d_pooled.sum(0),
            "hidden": active.T @ d_hidden,
            "hidden_bias": d_hidden.sum(0),
            "out": both.T @ error,
            "out_bias": error.sum(keepdims=True),
        }

    def fit(self, texts: list[str], labels: list[int]) -> "ByteFilters":
        order, target = np.random.default_rng(3), np.array(labels, "f4")
        encoded = [t.encode() for t in texts]
        mean = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        step = 0
        for _ in range(PASSES):
            shuffled = order.permutation(len(texts))
            for i in range(0, len(texts), BATCH):
                picked = shuffled[i : i + BATCH]
                step += 1
                for k, g in self.gradients(*chunks([encoded[j] for j in picked]), target[picked]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    scale = np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6
                    self.weights[k] -= (0.01 * mean[k] / (1 - 0.9**step) / scale).astype("f4")
        return self


def training_sample(docs: DataFrame, labelled: DataFrame, most: int, most_bytes: int) -> tuple[list[str], list[int]]:
    """At most ``most`` texts of ``docs`` for the rows (doc_id, label) of ``labelled``, half of each label if possible."""
    chosen = None
    for label in (0, 1):
        some = labelled.where(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most // 2)
        chosen = some if chosen is None else chosen.unionByName(some)
    texts = docs.where(F.octet_length("text").between(1, most_bytes)).join(F.broadcast(chosen), "doc_id")
    rows = texts.select("doc_id", "text", "label").dropDuplicates(["doc_id"]).collect()
    rows.sort(key=lambda r: r.doc_id)
    return [r.text for r in rows], [r.label for r in rows]


def train_filters(docs: DataFrame, labelled: DataFrame) -> ByteFilters | None:
    """The network fitted to (doc_id, label) rows, or None if they don't hold both labels."""
    texts, labels = training_sample(docs, labelled, TRAINING_TEXTS, TRAINING_BYTES)
    if len(set(labels)) < 2:
        log.warning("only %d label(s) to learn quality from; every text will score 0.5", len(set(labels)))
    return ByteFilters().fit(texts, labels) if len(set(labels)) == 2 else None


def score_texts(docs: DataFrame, model: ByteFilters | None, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """The other columns of ``docs`` with the probability of label 1 in ``score_col``."""

    def prepare():
        return lambda texts: [model.score(texts) if model else [0.5] * len(texts)]

    return map_texts(docs, text_col, f"{score_col} double", prepare)


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, label) of the labelled documents to learn from: two of three folds."""
    labels = read_table(spark, folder, "labels").where(~in_fold("doc_id", 3, 1))
    return labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("label is not null")


def keep_likely_good(docs: DataFrame, folder: str) -> DataFrame:
    """The rows of ``docs`` that the network scores 0.5 or more.

    It learns from all labelled documents of ``folder``, whether ``docs`` still has them or not: what earlier
    steps left may hold good texts only.
    """
    spark = docs.sparkSession
    model = train_filters(read_table(spark, folder, "documents").select("doc_id", "text"), quality_labels(spark, folder))
    scored = score_texts(docs.select("*", F.col("text").alias("_scored")), model, "_scored", "_score")
    return scored.where("_score >= 0.5").select(*docs.columns)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; those of the third fold are held out from learning."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_texts(docs, train_filters(docs, quality_labels(spark, folder)))
    return scored.select(
        "doc_id", in_fold("doc_id", 3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
