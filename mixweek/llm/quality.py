"""Quality scores from a small convolutional network over a text's bytes.

A text is split into overlapping chunks that cover it whole. Learned filters
slide over each chunk's bytes and keep their strongest response; the strongest
and the mean of these over all chunks combine into one probability. Beside the
bytes, filters see whether the bytes at a place have just occurred a short
distance before, which shows words repeated over and over.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mixweek import config

#: Bytes of a chunk, of the overlap between chunks, of a filter and of its step.
CHUNK, OVERLAP, WIDTH, STEP = 2048, 64, 8, 4
#: Numbers that describe a byte, filters, and the longest distance at which repeats are seen.
CHANNELS, FILTERS, LONGEST_REPEAT = 8, 32, 40
#: Chunks scored at once, which bounds memory for texts of any length.
CHUNKS_AT_ONCE = 64


def chunked(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Chunks of all texts as rows of bytes, padded with zeros, and the text that each belongs to."""
    parts, owners = [], []
    for k, text in enumerate(texts):
        for at in range(0, max(1, len(text) - OVERLAP), CHUNK - OVERLAP):
            parts.append(text[at:at + CHUNK].ljust(CHUNK, b"\0"))
            owners.append(k)
    return np.frombuffer(b"".join(parts), np.uint8).reshape(-1, CHUNK), np.array(owners, np.int64)


def repeats(chunks: np.ndarray) -> np.ndarray:
    """For each filter place, 1 where the same eight bytes began up to LONGEST_REPEAT bytes before."""
    grams = np.lib.stride_tricks.sliding_window_view(chunks, 8, axis=1)
    grams = np.ascontiguousarray(grams).view("<u8")[..., 0]
    here = np.ascontiguousarray(grams[:, ::STEP])
    found = np.zeros(here.shape, bool)
    first = -(-LONGEST_REPEAT // STEP)
    for distance in range(1, LONGEST_REPEAT + 1):
        found[:, first:] |= here[:, first:] == grams[:, first * STEP - distance:-distance:STEP]
    return (found & (here != 0)).astype(np.float32)


class Network:
    """Weights of the network; ``fit`` learns them, ``score`` applies them to whole texts."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        new = lambda *shape, scale: random.normal(0, scale, shape).astype(np.float32)
        self.weights = {"bytes": new(256, CHANNELS, scale=0.5),
                        "filters": new(WIDTH * CHANNELS + 1, FILTERS, scale=0.15),
                        "bias": np.zeros(FILTERS, np.float32), "top": new(2 * FILTERS, scale=0.1),
                        "base": np.zeros(1, np.float32)}

    def windows(self, chunks: np.ndarray) -> np.ndarray:
        """What the filters see at each place: the described bytes, and the repeat mark."""
        described = self.weights["bytes"][chunks].reshape(len(chunks), -1)
        seen = np.lib.stride_tricks.sliding_window_view(described, WIDTH * CHANNELS, axis=1)[:, ::STEP * CHANNELS]
        return np.concatenate((seen, repeats(chunks)[..., None]), axis=2)

    def responses(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's strongest response in each chunk, its place, and what the filters saw."""
        seen = self.windows(chunks)
        values = seen.reshape(-1, seen.shape[2]) @ self.weights["filters"]
        values = values.reshape(*seen.shape[:2], FILTERS)
        place = values.argmax(1)
        best = np.take_along_axis(values, place[:, None], 1)[:, 0] + self.weights["bias"]
        return np.maximum(best, 0), place, seen

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(pooled @ self.weights["top"] + self.weights["base"], -30, 30)))

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The probability of label 1 for each text; an empty text is one chunk of padding."""
        chunks, owners = chunked(texts)
        found = np.concatenate([self.responses(chunks[k:k + CHUNKS_AT_ONCE])[0]
                                for k in range(0, len(chunks), CHUNKS_AT_ONCE)])
        starts = np.flatnonzero(np.diff(owners, prepend=-1))
        mean = np.add.reduceat(found, starts) / np.bincount(owners)[:, None]
        return self.probability(np.concatenate((np.maximum.reduceat(found, starts), mean), 1)).astype(float)

    def gradients(self, texts: list[bytes], labels: np.ndarray, importance: np.ndarray) -> dict[str, np.ndarray]:
        chunks, owners = chunked(texts)
        found, place, seen = self.responses(chunks)
        starts, counts = np.flatnonzero(np.diff(owners, prepend=-1)), np.bincount(owners)
        highest = np.maximum.reduceat(found, starts)
        pooled = np.concatenate((highest, np.add.reduceat(found, starts) / counts[:, None]), 1)
        error = (self.probability(pooled) - labels) * importance / len(texts)
        top = self.weights["top"]
        push = (found == highest[owners]) * top[:FILTERS] + top[FILTERS:] / counts[owners, None]
        push = (push * error[owners, None] * (found > 0)).astype(np.float32)
        row = np.arange(len(chunks))[:, None]
        inputs = seen[row, place]
        to_bytes = push[..., None] * self.weights["filters"][:-1].T
        described = np.zeros_like(self.weights["bytes"])
        where = (place * STEP)[..., None] + np.arange(WIDTH)
        np.add.at(described, chunks[row[..., None], where], to_bytes.reshape(*push.shape, WIDTH, CHANNELS))
        return {"bytes": described, "filters": np.einsum("cfd,cf->df", inputs, push), "bias": push.sum(0),
                "top": pooled.T @ error, "base": error.sum(keepdims=True)}

    def fit(self, texts: list[bytes], labels: np.ndarray, rounds: int = 12, batch: int = 32,
            rate: float = 0.01, seed: int = 7) -> Network:
        """Adam over shuffled batches; both labels weigh the same in all."""
        random, step = np.random.default_rng(seed), 0
        share = np.bincount(labels, minlength=2) / max(1, len(labels))
        importance = np.where(share[labels] > 0, 0.5 / np.maximum(share[labels], 1e-9), 0)
        mean = {k: np.zeros_like(w) for k, w in self.weights.items()}
        square = {k: np.zeros_like(w) for k, w in self.weights.items()}
        for turn in range(rounds):
            order = random.permutation(len(texts))
            for at in range(0, len(order), batch):
                part, step = order[at:at + batch], step + 1
                pace = rate * (1 - turn / rounds)
                for k, g in self.gradients([texts[i] for i in part], labels[part], importance[part]).items():
                    mean[k] = 0.9 * mean[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    self.weights[k] = (self.weights[k] - pace * (mean[k] / (1 - 0.9 ** step)) / (
                        np.sqrt(square[k] / (1 - 0.99 ** step)) + 1e-7)).astype(np.float32)
        return self


def held_out(doc_id) -> F.Column:
    """True for the quarter of documents whose labels are kept for testing."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 4 == 2, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample_rows: int = 2000, longest_text: int = 100_000) -> Network:
    """Fit the network on a sample of labelled documents outside the held-out quarter.

    The sample is bounded: ``sample_rows`` documents, spread evenly by a hash of
    their ids, of at most ``longest_text`` bytes each. It is chosen by ids and
    lengths, so that no other text moves. Of rows with one id, the first text
    in order counts. Rows without a label or an id are left out. Without any
    sample the network stays neutral: 0.5.
    """
    known = (labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("quality").alias("quality")))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).where(
        F.octet_length("text") <= longest_text)
    chosen = (texts.select("doc_id").distinct().join(known, "doc_id").withColumn("order", F.xxhash64("doc_id"))
              .orderBy("order", "doc_id").limit(sample_rows))
    rows = (texts.join(F.broadcast(chosen), "doc_id").groupBy("order", "doc_id", "quality").agg(F.min("text").alias("text"))
            .collect())
    rows.sort(key=lambda r: (r.order, r.doc_id))
    network = Network()
    if not rows:
        network.weights["top"][:] = 0
        return network
    return network.fit([r.text.encode() for r in rows], np.array([r.quality for r in rows], np.int64))


def score(docs: DataFrame, network: Network, name: str = "score") -> DataFrame:
    """Add the probability that a document is good, from its text alone.

    All columns are kept; a column called ``name`` is replaced. A null text
    is scored as the empty text.
    """
    config.pickle_by_value(sys.modules[__name__])
    weights = docs.sparkSession.sparkContext.broadcast(network.weights)
    docs = docs.drop(name)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Network()
        model.weights = weights.value
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                texts = [(t.as_py() or "").encode() for t in part["text"]]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(model.score(texts))], [*part.schema.names, name])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(apply, f"{schema}, `{name}` double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality score and verdict, by a network trained on the labelled ones."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    network = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score(docs.select("doc_id", "text"), network).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))
