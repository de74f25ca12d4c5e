"""Judge documents' quality by random-indexing word vectors and a small network.

A word's vector is the sum of the random index vectors of the words around it, so
words that keep the same company are close.  A document is the mean of its
words' vectors; a two-layer network scores that, and a temperature fitted on rows
that it wasn't trained on makes the scores probabilities.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsight.llm.text_arrays import byte_sums, chunks, stretch, utf8

#: Labelled documents that one model is learned from at most.
SAMPLE = 6000
WORDS, WIDTH, HIDDEN, AROUND = 1 << 15, 64, 32, 2

# White space, punctuation, and letters and digits with everything beyond ASCII.
_KIND = np.array([0 if b in (9, 10, 11, 12, 13, 32) else 2 if b > 127 or chr(b).isalnum() else 1 for b in range(256)], np.uint8)


def learn_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label: str = "quality", sample: int = SAMPLE) -> bytes:
    """Learn from the labelled documents, at most ``sample`` of them by a hash of their id, and return the model.

    Rows without an id or a label are left out.  Labels are 1 for good and 0 for
    the rest.  With labels of one kind, or none, every text gets their share, or 0.5.
    """
    chosen = labels.where(F.col(label).isNotNull() & F.col(id_column).isNotNull()).select(id_column, F.col(label).cast("int").alias("label"))
    chosen = chosen.orderBy(F.xxhash64(id_column), id_column, "label").limit(sample)
    texts = docs.select(id_column, F.col(text_column).alias("text")).join(F.broadcast(chosen), id_column).select(id_column, "text", "label")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = list(batches)
        if held:
            rows = pa.Table.from_batches(held)
            yield pa.record_batch([pa.array([_learned(rows["text"], rows["label"].to_numpy())], pa.binary())], names=["model"])

    # The sample is bounded, so one task can hold it.
    found = texts.repartition(1).sortWithinPartitions(id_column, "label").mapInArrow(run, "model binary").collect()
    return bytes(found[0]["model"]) if found else _saved(chance=np.array(0.5))


def quality_score(text: Column, model: bytes) -> Column:
    """The probability that a text is good; null and empty texts are scored like any other."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(_scores(texts, _parts(model)))

    return score(text)


_read: dict[bytes, dict[str, np.ndarray]] = {}


def _parts(model: bytes) -> dict[str, np.ndarray]:
    if model not in _read:
        _read.clear()
        _read[model] = dict(np.load(io.BytesIO(model)))
    return _read[model]


def _saved(**parts: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **parts)
    return out.getvalue()


def _words(texts) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pieces of the column: each word's row among the vectors, and where each text's words start."""
    data, bounds = utf8(texts)
    for a, b in chunks(bounds):
        part, own = data[bounds[a] : bounds[b]], bounds[a : b + 1] - bounds[a]
        kind = _KIND[part]
        new = np.ones(len(part) + 1, bool)
        new[1:-1] = kind[1:] != kind[:-1]
        new[own] = True
        edges = np.flatnonzero(new)
        starts = edges[:-1]
        word = kind[starts] > 0
        rows = (stretch(byte_sums(part), starts[word], edges[1:][word]) >> np.uint64(49)).astype(np.int64)
        yield rows, np.searchsorted(starts[word], own)


def _index_vectors() -> np.ndarray:
    """A sparse random vector for each word: a few entries of 1 and -1."""
    random = np.random.default_rng(11)
    vectors = np.zeros((WORDS, WIDTH), np.float32)
    places = random.integers(0, WIDTH, (WORDS, 6))
    vectors[np.arange(WORDS)[:, None], places] = np.where(np.arange(6) % 2, -1, 1)
    return vectors


def _word_vectors(texts) -> np.ndarray:
    index = _index_vectors()
    company = np.zeros_like(index)
    for rows, firsts in _words(texts):
        text = np.repeat(np.arange(len(firsts) - 1), np.diff(firsts))
        for step in range(1, AROUND + 1):
            near = text[step:] == text[:-step]
            pairs, often = np.unique((rows[:-step][near] << 15) + rows[step:][near], return_counts=True)
            left, right = pairs >> 15, pairs & (WORDS - 1)
            for at in range(0, len(pairs), 1 << 16):
                a, b, n = left[at : at + (1 << 16)], right[at : at + (1 << 16)], often[at : at + (1 << 16), None].astype(np.float32)
                np.add.at(company, a, n * index[b])
                np.add.at(company, b, n * index[a])
    vectors = index / np.sqrt(6) + company / np.maximum(np.linalg.norm(company, axis=1, keepdims=True), 1e-6)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)).astype(np.float32)


def _pooled(texts, vectors: np.ndarray) -> np.ndarray:
    """The mean of each text's word vectors, its size, how alike neighbouring words are, and the number of words."""
    out = []
    for rows, firsts in _words(texts):
        total, alike, sizes = np.zeros((len(firsts) - 1, WIDTH)), np.zeros(len(firsts) - 1), np.diff(firsts)
        text = np.repeat(np.arange(len(sizes)), sizes)
        for at in range(0, len(rows), 1 << 15):
            own = text[at : at + (1 << 15)]
            starts = np.flatnonzero(np.diff(own, prepend=-1))
            found = vectors[rows[at : at + (1 << 15) + 1]]
            total[own[starts]] += np.add.reduceat(found[: len(own)], starts, axis=0)
            pairs = np.einsum("ij,ij->i", found[:-1], found[1:])
            alike += np.bincount(own[: len(pairs)], pairs * (own[: len(pairs)] == text[at + 1 : at + 1 + len(pairs)]), len(sizes))
        mean = total / np.maximum(sizes, 1)[:, None]
        out.append(np.column_stack([mean, np.linalg.norm(mean, axis=1), alike / np.maximum(sizes - 1, 1), np.log1p(sizes)]))
    return np.concatenate(out) if out else np.zeros((0, WIDTH + 3))


def _forward(x: np.ndarray, net: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(x @ net["w1"] + net["b1"], 0)
    return hidden, hidden @ net["w2"] + net["b2"]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _scores(texts, model: dict[str, np.ndarray]) -> np.ndarray:
    if "chance" in model:
        return np.full(len(texts), float(model["chance"]))
    x = (_pooled(texts, model["vectors"]) - model["mean"]) / model["spread"]
    return _sigmoid(_forward(x, model)[1] / model["temperature"])


def _learned(texts, labels: np.ndarray) -> bytes:
    if len(set(labels.tolist())) < 2:
        return _saved(chance=np.array(float(labels[0])))
    vectors = _word_vectors(texts)
    x = _pooled(texts, vectors)
    mean, spread = x.mean(axis=0), x.std(axis=0) + 1e-6
    x, y = (x - mean) / spread, (labels > 0).astype(float)
    random = np.random.default_rng(5)
    order = random.permutation(len(y))
    train, aside = order[len(y) // 5 :], order[: len(y) // 5]
    net = {"w1": random.normal(0, (2 / x.shape[1]) ** 0.5, (x.shape[1], HIDDEN)), "b1": np.zeros(HIDDEN), "w2": random.normal(0, HIDDEN**-0.5, HIDDEN), "b2": np.zeros(1)}
    first, second = ({k: np.zeros_like(v) for k, v in net.items()} for _ in range(2))
    step = 0
    for _ in range(60):
        random.shuffle(train)
        for at in range(0, len(train), 64):
            step += 1
            rows = train[at : at + 64]
            hidden, out = _forward(x[rows], net)
            error = (_sigmoid(out) - y[rows]) / len(rows)
            back = np.outer(error, net["w2"]) * (hidden > 0)
            slopes = {"w1": x[rows].T @ back + 1e-4 * net["w1"], "b1": back.sum(axis=0), "w2": hidden.T @ error + 1e-4 * net["w2"], "b2": error.sum(keepdims=True)}
            for k, slope in slopes.items():
                first[k] += 0.1 * (slope - first[k])
                second[k] += 0.001 * (slope**2 - second[k])
                net[k] -= 0.002 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    out = _forward(x[aside], net)[1] if len(aside) else np.zeros(0)
    losses = {t: np.mean(np.logaddexp(0, np.where(y[aside] > 0, -out, out) / t)) for t in np.geomspace(0.25, 8, 41)} if len(aside) else {1.0: 0.0}
    return _saved(vectors=vectors, mean=mean, spread=spread, temperature=np.array(min(losses, key=losses.get)), **net)
