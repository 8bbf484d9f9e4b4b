"""Language of a text as a mixture of the languages learned from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.sampling import bounded_sample
from tallyframe.llm.words import text_bytes

UNDETERMINED = "und"
# Labelled documents that the n-gram counts are taken from.
TRAINING_DOCUMENTS = 20_000
_BUCKETS = 1 << 15
_STEPS = 20

# Letters in lower case, everything else in ASCII a space. Bytes above ASCII are
# parts of letters; adding 32 to 0x80-0x9E lower-cases the accented Latin ones.
_FOLD = np.full(256, 32, np.uint8)
_FOLD[97:123] = _FOLD[65:91] = np.arange(97, 123)
_FOLD[128:] = np.arange(128, 256)
_FOLD[0x80:0x9F] += 32


class LanguageModel(NamedTuple):
    languages: list[str]
    log_likelihood: np.ndarray  # by n-gram bucket and language


def fit(labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", lang_column: str = "lang",
        training_documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Count byte trigrams per language over a bounded sample of the labelled rows.

    Rows without a language are left out. Without any row the model knows no
    language and every text is undetermined.
    """
    rows = labelled.where(F.col(lang_column).isNotNull())
    sample = bounded_sample(rows, F.col(id_column), training_documents).select(
        F.col(lang_column).alias("lang"), F.col(text_column).alias("text"))
    # The sample is bounded, so eight tasks hold it and send back eight counts per language.
    parts = sample.repartition(8).mapInArrow(_count_languages, "lang string, counts binary").collect()
    languages = sorted({p.lang for p in parts})
    counts = np.zeros((_BUCKETS, len(languages)))
    for p in parts:
        counts[:, languages.index(p.lang)] += np.frombuffer(p.counts, np.int64)
    smoothed = counts + 0.5
    return LanguageModel(languages, np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32))


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score``, the share of the text in that language (0 to 1).

    ``und`` with score 0 for a null text, one without a letter, or an empty model.
    """
    return F.arrow_udf(lambda texts: _identify(texts, model), "struct<lang:string,score:double>")(text)


def _trigrams(data: np.ndarray) -> np.ndarray:
    """Hashed trigrams that have a letter in their middle, as counts per bucket."""
    folded = np.full(len(data) + 2, 32, np.uint32)
    folded[1:-1] = _FOLD[data]
    codes = (folded[:-2] << 16 | folded[1:-1] << 8 | folded[2:])[folded[1:-1] != 32]
    return np.bincount(codes * np.uint32(2654435761) >> np.uint32(17), minlength=_BUCKETS)


def _count_languages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        data, offsets = text_bytes(batch.column(1))
        for i, lang in enumerate(batch.column(0).to_pylist()):
            counts[lang] = counts.get(lang, 0) + _trigrams(data[offsets[i]: offsets[i + 1]])
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(counts), pa.string()), pa.array([c.tobytes() for c in counts.values()], pa.binary())],
        ["lang", "counts"])


def _identify(texts: pa.Array, model: LanguageModel) -> pa.Array:
    data, offsets = text_bytes(texts)
    found = []
    for i in range(len(texts)):
        part = data[offsets[i]: offsets[i + 1]]
        if model.languages and _has_letter(part):
            chosen, shares = language_mixture(_trigrams(part), model.log_likelihood)
            best = int(np.argmax(shares))
            found.append({"lang": model.languages[chosen[best]], "score": float(shares[best])})
        else:
            found.append({"lang": UNDETERMINED, "score": 0.0})
    return pa.array(found, pa.struct([("lang", pa.string()), ("score", pa.float64())]))


def _has_letter(data: np.ndarray) -> bool:
    folded = _FOLD[data]
    return bool(((folded > 32) & (folded < 128)).any()) or any(map(str.isalpha, data.tobytes().decode("utf-8", "ignore")))


def language_mixture(counts: np.ndarray, log_likelihood: np.ndarray) -> tuple[list[int], np.ndarray]:
    """The languages of a text and their shares.

    Expectation-maximisation over all languages ranks them by share. They are then
    added in that order as long as the likelihood gains more than half the
    logarithm of the text's length per language (trigrams overlap, so their
    likelihood counts a third).
    """
    used = np.flatnonzero(counts)
    weights, logs = counts[used].astype(np.float64), log_likelihood[used].astype(np.float64)
    likelihood = np.exp(logs)
    order = np.argsort(-_shares(likelihood, weights), kind="stable").tolist()
    chosen, shares = order[:1], np.ones(1)
    total = weights @ logs[:, order[0]]
    for candidate in order[1:]:
        wider = _shares(likelihood[:, [*chosen, candidate]], weights)
        gained = weights @ np.log(likelihood[:, [*chosen, candidate]] @ wider)
        if (gained - total) / 3 <= 0.5 * np.log(weights.sum()):
            break
        chosen, shares, total = [*chosen, candidate], wider, gained
    return chosen, shares


def _shares(likelihood: np.ndarray, weights: np.ndarray) -> np.ndarray:
    shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(_STEPS):
        before = shares
        shares = shares * (likelihood.T @ (weights / (likelihood @ shares))) / weights.sum()
        if np.abs(shares - before).max() < 1e-3:
            break
    return shares
