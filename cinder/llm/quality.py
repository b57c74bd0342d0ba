"""Document quality by a byte-level convolutional network, trained and applied with NumPy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.llm.bytetext import Texts, pieces
from cinder.llm.storage import in_small_batches, remainder_of_id
from cinder.sources.tables import load_table

CHUNK, STEP = 512, 448  # bytes of a chunk, and from one chunk's start to the next
WIDTH, STRIDE, VALUES, FILTERS = 8, 4, 8, 24  # bytes a filter sees, steps between them, values of a byte, filters
SAMPLE = 2000  # training documents of each label at most
BLOCK = 256  # chunks looked at at once
THRESHOLD = 0.3


def chunk_starts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Where the chunks that cover all texts start, and each chunk's text; an empty text has one chunk."""
    sizes = np.diff(texts.offsets)
    counts = 1 + np.maximum(0, -(-(sizes - CHUNK) // STEP))
    owner = np.repeat(np.arange(len(sizes)), counts)
    inner = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return texts.offsets[owner] + inner * STEP, owner


def chunk_bytes(texts: Texts, starts: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """The bytes of each chunk, filled with zeros beyond its text."""
    at = starts[:, None] + np.arange(CHUNK)
    inside = at < texts.offsets[owner + 1][:, None]
    data = texts.data if len(texts.data) else np.zeros(1, np.uint8)
    return np.where(inside, data[np.minimum(at, len(data) - 1)], 0).astype(np.uint8)


@dataclass
class Network:
    """Byte values, filters over neighbouring bytes, and weights of what the filters find.

    In each chunk a filter reports its strongest response. A document is
    judged by the mean and by the maximum of these over all its chunks.
    """

    seed: int = 7
    parts: dict[str, np.ndarray] = field(default_factory=dict)

    def __post_init__(self):
        random = np.random.default_rng(self.seed)
        normal = lambda *shape, scale: (random.standard_normal(shape) * scale).astype(np.float32)
        self.parts = self.parts or {
            "bytes": normal(256, VALUES, scale=0.5), "filters": normal(WIDTH * VALUES, FILTERS, scale=0.2),
            "shift": np.zeros(FILTERS, np.float32), "weights": normal(2 * FILTERS, scale=0.1), "bias": np.zeros(1, np.float32)}

    def windows(self, chunks: np.ndarray) -> np.ndarray:
        values = self.parts["bytes"][chunks].reshape(len(chunks), -1)
        views = np.lib.stride_tricks.sliding_window_view(values, WIDTH * VALUES, axis=1)[:, ::STRIDE * VALUES]
        return np.ascontiguousarray(views)

    def strongest(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each filter's largest response in each chunk, where it was, and what the filter saw there."""
        windows = self.windows(chunks)
        found = windows.reshape(-1, WIDTH * VALUES) @ self.parts["filters"]
        found = found.reshape(len(chunks), -1, FILTERS)
        place = found.argmax(axis=1)
        return np.maximum(found.max(axis=1) + self.parts["shift"], 0), place, windows[np.arange(len(chunks))[:, None], place]

    def judge(self, pooled: np.ndarray, borders: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Probabilities of documents whose chunks start at ``borders``, and what they rest on."""
        counts = np.diff(np.append(borders, len(pooled)))[:, None]
        both = np.hstack([np.add.reduceat(pooled, borders) / counts, np.maximum.reduceat(pooled, borders)])
        return 1 / (1 + np.exp(-np.clip(both @ self.parts["weights"] + self.parts["bias"], -30, 30))), both

    def score(self, texts: Texts) -> np.ndarray:
        """One probability for each text, from all its bytes."""
        starts, owner = chunk_starts(texts)
        pooled = [self.strongest(chunk_bytes(texts, starts[i:i + BLOCK], owner[i:i + BLOCK]))[0]
                  for i in range(0, len(starts), BLOCK)]
        return self.judge(np.concatenate(pooled), np.flatnonzero(np.diff(owner, prepend=-1)))[0]

    def gradients(self, chunks: np.ndarray, borders: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Slopes of the log loss; only a filter's strongest window has one."""
        blocks = [self.strongest(chunks[i:i + BLOCK]) for i in range(0, len(chunks), BLOCK)]
        pooled, place, windows = (np.concatenate(part) for part in zip(*blocks, strict=True))
        scores, both = self.judge(pooled, borders)
        error = ((scores - labels) / len(labels)).astype(np.float32)
        counts = np.diff(np.append(borders, len(chunks)))
        owner = np.repeat(np.arange(len(labels)), counts)
        mean, top = np.split(error[:, None] * self.parts["weights"], 2, axis=1)
        slope = mean[owner] / counts[owner][:, None] + top[owner] * (pooled == both[owner, FILTERS:])
        slope *= pooled > 0
        chunk = np.arange(len(chunks))[:, None]
        filters = np.einsum("cfw,cf->wf", windows, slope)
        values = slope[:, :, None] * self.parts["filters"].T
        seen = chunks[chunk[:, :, None], place[:, :, None] * STRIDE + np.arange(WIDTH)]
        bytes_slope = np.zeros((256, VALUES), np.float32)
        np.add.at(bytes_slope, seen.reshape(-1), values.reshape(-1, VALUES))
        return {"bytes": bytes_slope, "filters": filters, "shift": slope.sum(axis=0), "weights": both.T @ error,
                "bias": error.sum(keepdims=True)}


def fit(documents: list[np.ndarray], labels: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.01) -> Network:
    """Train a network on documents given as arrays of chunks, with Adam steps in a fixed random order."""
    network, random = Network(), np.random.default_rng(11)
    means = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in network.parts.items()}
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(documents))
        for picked in np.split(order, range(batch, len(order), batch)):
            if not len(picked):
                continue
            step += 1
            sizes = [len(documents[i]) for i in picked]
            slopes = network.gradients(np.concatenate([documents[i] for i in picked]), np.cumsum([0, *sizes[:-1]]), labels[picked])
            for name, slope in slopes.items():
                first, second = means[name]
                first += 0.1 * (slope - first)
                second += 0.01 * (slope * slope - second)
                network.parts[name] -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-7)
    return network


def training_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All chunks of each text, as one binary value."""
    for batch in batches:
        for texts in pieces(batch.column(1)):
            starts, owner = chunk_starts(texts)
            borders = np.searchsorted(owner, np.arange(len(texts) + 1))
            rows = [chunk_bytes(texts, starts[a:b], owner[a:b]).tobytes() for a, b in zip(borders, borders[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), pa.array(rows, pa.binary())],
                                             ["label", "chunks"])


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Network:
    """Fit a network to ``labels`` (``doc_id, label``) of at most ``sample`` documents of each label.

    The ids with the lowest hashes are taken, so the sample depends neither on
    partitions nor on order. Their texts are learned from in full. An id with several labels counts as 1 if any is;
    one with several texts gives one of them. Without any labelled text the
    network is untrained and its scores carry no meaning.
    """
    judged = labels.filter("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    lowest = [judged.filter(F.col("label") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for label in (0, 1)]
    picked = lowest[0].unionByName(lowest[1])
    texts = (in_small_batches(docs).join(F.broadcast(picked), "doc_id").groupBy("doc_id").agg(F.max("label").alias("label"), F.max("text").alias("text"))
             .select(F.col("label").cast("int"), "text"))
    rows = texts.mapInArrow(training_chunks, "label int, chunks binary").collect()
    rows.sort(key=lambda row: (row["label"], bytes(row["chunks"])))
    if not rows:
        return Network()
    return fit([np.frombuffer(row["chunks"], np.uint8).reshape(-1, CHUNK) for row in rows],
               np.array([row["label"] for row in rows], np.float32))


def scorer(parts: Broadcast):
    """A column function from texts to scores."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        network = Network(parts=parts.value)
        found = [network.score(texts) for texts in pieces(column)]
        return pa.array(np.concatenate(found) if found else [], pa.float64())

    return score


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """All columns of ``docs`` plus ``score`` between 0 and 1; it replaces a column of that name.

    Only the text counts. A null text is scored like an empty one, and equal
    texts get equal scores.
    """
    held = docs.sparkSession.sparkContext.broadcast(network.parts)
    return in_small_batches(docs).withColumn("score", scorer(held)("text"))


def trained_on(spark: SparkSession, docs: DataFrame, folder: str) -> Network:
    """A network for the quality labels stored in ``folder``, without the documents held out."""
    labels = load_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return train(docs, labels.filter(remainder_of_id("doc_id", 5) != 0))


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents; those with crc32(doc_id) divisible by 5 are held out of training."""
    docs = load_table(spark, folder, "documents").select("doc_id", "text")
    return score_quality(docs, trained_on(spark, docs, folder)).select(
        "doc_id", (remainder_of_id("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
