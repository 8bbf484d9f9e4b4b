"""Quality classifier: random-indexing word vectors and a small neural network."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.sampling import labelled_sample
from tallyframe.llm.words import Words, pieces, split_words
from tallyframe.session import checkpointed

# Labelled documents that word vectors and network are learned from.
TRAINING_DOCUMENTS = 20_000

_DIMENSIONS = 32
_SYMBOLS = 1 << 14  # of words by hash, and again of word shapes
_NEIGHBOURS = (1, 2)
_HIDDEN = 32
_EPOCHS = 60

_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True
_MARK = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])

_random = np.random.Generator(np.random.PCG64(11))
# Every symbol's index vector: a few random entries of 1 or -1.
_INDEX_VECTORS = (_random.choice([-1, 1], (2 * _SYMBOLS, _DIMENSIONS))
                  * (_random.random((2 * _SYMBOLS, _DIMENSIONS)) < 0.15)).astype(np.float32)


class QualityModel(NamedTuple):
    vectors: np.ndarray  # context vector of each symbol
    mean: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float


def _symbols(words: Words) -> np.ndarray:
    """Two symbols per word: its identity and its shape.

    The shape has the length, the use of capitals, the punctuation and whether the
    word repeats the one before it.
    """
    upper, marks = (np.concatenate([[0], np.cumsum(kind[words.data], dtype=np.int32)]) for kind in (_UPPER, _MARK))
    length = words.ends - words.starts
    n_upper, n_marks = (c[words.ends] - c[words.starts] for c in (upper, marks))
    last = words.data[words.ends - 1]
    repeats = np.zeros(len(length), np.int64)
    repeats[1:] = words.hashes[1:] == words.hashes[:-1]
    capitals = np.where(n_upper == 0, 0, np.where(n_upper == 1, 1, 2 + (n_upper + n_marks == length)))
    shape = np.minimum(length, 15) // 2
    for value, size in ((capitals, 4), (np.minimum(n_marks, 3), 4), (np.where(_MARK[last], last % 64, 0), 64), (repeats, 2)):
        shape = shape * size + value
    return np.stack([(words.hashes >> np.uint64(50)).astype(np.int64), _SYMBOLS + shape])


def fit(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality",
        training_documents: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learn from a bounded sample of the labelled texts (label 1: good).

    A symbol's vector is the sum of its neighbours' index vectors over the sample.
    A fifth of the sample is kept from the network and sets the temperature that
    makes its probabilities fit. Without labels every text scores one half.
    """
    sample = checkpointed(
        labelled_sample(docs, labels, id_column, text_column, label_column, training_documents).repartition(8))
    # Eight partitions send back one table of vectors each.
    parts = sample.select("text").mapInArrow(_context_vectors, "vectors binary").collect()
    vectors = sum((np.frombuffer(p.vectors, np.float32).reshape(-1, _DIMENSIONS) for p in parts),
                  np.zeros((2 * _SYMBOLS, _DIMENSIONS), np.float32))
    vectors = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)
    pooled = F.arrow_udf(lambda texts: pa.array(list(_pooled(texts, vectors)), pa.list_(pa.float32())), "array<float>")
    rows = sample.select(pooled("text").alias("x"), "label").collect()
    x = np.array([r.x for r in rows], np.float32)
    return _trained(x, np.array([r.label for r in rows], np.float32), vectors)


def quality(text: Column, model: QualityModel) -> Column:
    """Probability (0 to 1) that a text is good; null counts as empty."""
    return F.arrow_udf(lambda texts: pa.array(_probability(_pooled(texts, model.vectors), model), pa.float64()),
                       "double")(text)


def _context_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    vectors = np.zeros((2 * _SYMBOLS, _DIMENSIONS))
    for batch in batches:
        for _, texts in pieces(batch.column(0)):
            words = split_words(texts)
            if not len(words.starts):
                continue
            symbols = _symbols(words)
            index = _INDEX_VECTORS[symbols[0]] + _INDEX_VECTORS[symbols[1]]
            doc = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
            around = np.zeros_like(index)
            for step in _NEIGHBOURS:
                same = (doc[step:] == doc[:-step])[:, None]
                around[step:] += index[:-step] * same
                around[:-step] += index[step:] * same
            for kind in symbols:
                for d in range(_DIMENSIONS):
                    vectors[:, d] += np.bincount(kind, around[:, d], 2 * _SYMBOLS)
    yield pa.RecordBatch.from_arrays([pa.array([vectors.astype(np.float32).tobytes()], pa.binary())], ["vectors"])


def _pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Per text the means of its words' context vectors, its shapes' context vectors and index vectors, and its length."""
    out = np.zeros((len(texts), 3 * _DIMENSIONS + 1), np.float32)
    for first, piece in pieces(texts):
        words = split_words(piece)
        if not len(words.starts):
            continue
        symbols = _symbols(words)
        for row, (a, b) in enumerate(zip(words.bounds, words.bounds[1:]), first):
            for begin in range(a, b, 1 << 16):
                identity, shape = symbols[:, begin: min(b, begin + (1 << 16))]
                out[row, :-1] += np.concatenate([
                    vectors[identity].sum(axis=0), vectors[shape].sum(axis=0), _INDEX_VECTORS[shape].sum(axis=0)])
            out[row, :-1] /= max(1, b - a)
            out[row, -1] = np.log1p(b - a)
    return out


def _logits(x: np.ndarray, layers) -> tuple[np.ndarray, np.ndarray]:
    hidden = np.maximum(0, x @ layers[0] + layers[1])
    return hidden @ layers[2] + layers[3], hidden


def _probability(x: np.ndarray, model: QualityModel) -> np.ndarray:
    logits, _ = _logits((x - model.mean) / model.scale, model.layers)
    return 1 / (1 + np.exp(-np.clip(logits / model.temperature, -60, 60).astype(np.float64)))


def _trained(x: np.ndarray, label: np.ndarray, vectors: np.ndarray) -> QualityModel:
    """A network of two layers fitted by Adam in small batches."""
    draw = np.random.Generator(np.random.PCG64(3))
    width = 3 * _DIMENSIONS + 1
    order = np.lexsort((*x.T[:4], label)) if len(x) else np.zeros(0, np.int64)  # whatever order the rows came in
    order = draw.permutation(order)
    x, label = x.reshape(-1, width)[order], label[order]
    mean, scale = (x.mean(axis=0), x.std(axis=0) + 1e-3) if len(x) else (np.zeros(width), np.ones(width))
    x = (x - mean) / scale
    weights = [draw.normal(0, width ** -0.5, (width, _HIDDEN)), np.zeros(_HIDDEN), np.zeros(_HIDDEN), np.zeros(1)]
    if len(x):
        weights[2] = draw.normal(0, _HIDDEN ** -0.5, _HIDDEN)
    n_fit = len(x) - len(x) // 5
    moments, step = [(np.zeros_like(w), np.zeros_like(w)) for w in weights], 0
    for _ in range(_EPOCHS):
        for batch in np.array_split(draw.permutation(n_fit), max(1, n_fit // 128)) if n_fit else ():
            logits, hidden = _logits(x[batch], weights)
            error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - label[batch]) / len(batch)
            back = np.outer(error, weights[2]) * (hidden > 0)
            slopes = [x[batch].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
            step += 1
            for w, g, (m, v) in zip(weights, slopes, moments):
                g = g + 1e-4 * w
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                w -= 0.003 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    layers = (*weights[:3], float(weights[3][0]))
    temperature = 1.0
    if len(x) > n_fit:
        logits, _ = _logits(x[n_fit:], layers)
        options = np.geomspace(0.5, 10, 40)
        losses = [np.logaddexp(0, np.where(label[n_fit:] > 0, -logits, logits) / t).mean() for t in options]
        temperature = float(options[int(np.argmin(losses))])
    return QualityModel(vectors, mean, scale, layers, temperature)
