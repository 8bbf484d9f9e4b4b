"""Removes passages that repeat earlier text anywhere in the corpus."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.words import mixed, pieces, rolling_hashes, split_words

# Words that a factor must have at least to be a duplicate.
MIN_FACTOR_WORDS = 20
# Texts are compared with each other in blocks of this size before anything is shuffled.
BLOCK_BYTES = 4 << 20

_SEED_WORDS = 6
_HASH_BYTES = 6
_ENTRY_SCHEMA = "seed long, doc_id long, at long, windows binary, known long"
_FACTOR_SCHEMA = "doc_id long, version long, first_word long, windows long"


def duplicate_factors(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      min_words: int = MIN_FACTOR_WORDS) -> DataFrame:
    """Factors of each text that are copied from earlier text.

    Each text is parsed against all text before it (smaller ids, and its own
    beginning): a factor is a run of words of which every ``min_words`` consecutive
    ones occur earlier in the same order. Returns ``doc_id``, ``version`` (checksum
    of the text, which tells rows with the same id apart), ``first_word`` and
    ``windows``: the factor covers ``windows + min_words - 1`` words. Long factors
    may come in adjoining parts. Rows repeated exactly count as one document, null
    ids come first, null texts have no words.

    The reference is indexed in blocks. Inside a block of texts, repeats are found
    at once and only the first occurrence is passed on, so a passage shared by a
    third of all documents is shuffled once per block. The index over all blocks is
    keyed by seeds: the smallest hash of six consecutive words in a window, which
    equal windows share. An index entry holds the windows around one seed, and is
    compared with the entries of earlier text under the same seed.
    """
    entries = docs.select(
        F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"),
    ).mapInArrow(lambda batches: _index_blocks(batches, min_words), _ENTRY_SCHEMA)
    order = ["seed", "doc_id", "at"]
    return entries.repartition("seed").sortWithinPartitions(*order).mapInArrow(_match_entries, _FACTOR_SCHEMA)


def deduplicated(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 min_words: int = MIN_FACTOR_WORDS) -> DataFrame:
    """``doc_id``, ``text`` without its duplicate factors, ``n_words`` and ``n_removed``.

    The words that stay are joined by one space; a null text gives an empty one.
    """
    factors = (
        duplicate_factors(docs, id_column, text_column, min_words)
        .groupBy("doc_id", "version").agg(F.collect_list(F.struct("first_word", "windows")).alias("factors"))
    )
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).withColumn(
        "version", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).bitwiseAND(0x7FFFFFFF))
    same = texts["doc_id"].eqNullSafe(factors["doc_id"]) & (texts["version"] == factors["version"])
    cut = F.arrow_udf(lambda t, f: _without_factors(t, f, min_words),
                      "struct<text:string,n_words:long,n_removed:long>")
    return texts.join(factors, same, "left").select(
        texts["doc_id"], cut(texts["text"], F.col("factors")).alias("cut")).select("doc_id", "cut.*")


def _index_blocks(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in pieces(batch.column(1), BLOCK_BYTES):
            yield _index_block(batch.column(0).slice(first, len(texts)), texts, min_words)


def _index_block(ids: pa.Array, texts: pa.Array, min_words: int) -> pa.RecordBatch:
    """Index entries of a block, and its windows that repeat an earlier one inside the block."""
    versions = [zlib.crc32(t.as_buffer() if t.is_valid else b"") & 0x7FFFFFFF for t in texts]
    rows = pa.table({"id": ids, "version": versions, "row": range(len(ids))}).group_by(["id", "version"]).aggregate(
        [("row", "min")]).sort_by([("id", "ascending"), ("version", "ascending")])
    # Sorting puts null ids last, but the shuffled order has them first.
    rows = pa.concat_tables([rows.filter(pc.is_null(rows["id"])), rows.filter(pc.is_valid(rows["id"]))])
    words = split_words(texts.take(rows["row_min"].combine_chunks()))
    windows = rolling_hashes(words.hashes, min_words)
    doc = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))[: len(windows)]
    starts = np.flatnonzero(words.bounds[doc + 1] - np.arange(len(windows)) >= min_words)
    seeds, places = _smallest(rolling_hashes(words.hashes, _SEED_WORDS), min_words - _SEED_WORDS + 1)

    hashes = windows[starts]
    order = np.argsort(hashes, kind="stable")
    repeated = np.zeros(len(starts), bool)
    repeated[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]

    # Runs of windows that share a seed, or that all repeat earlier text of the block.
    fresh = np.ones(len(starts) + 1, bool)
    fresh[1:-1] = ((np.diff(starts) != 1) | (repeated[1:] != repeated[:-1])
                   | ~repeated[1:] & (places[starts[1:]] != places[starts[:-1]]))
    limits = np.flatnonzero(fresh) if len(starts) else np.zeros(1, np.int64)
    heads = limits[:-1]
    known = repeated[heads]
    data = np.ascontiguousarray(hashes.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES])
    packed = pa.Array.from_buffers(pa.binary(), len(heads), [
        None, pa.py_buffer((limits * _HASH_BYTES).astype(np.int32)), pa.py_buffer(data)])
    first_word = starts[heads]
    owner = doc[first_word]
    at = (rows["version"].to_numpy()[owner] << 32) + first_word - words.bounds[owner]
    # Known repeats only pass through; any seed does for them.
    return pa.RecordBatch.from_arrays([
        pa.array(np.where(known, mixed(at.astype(np.uint64)), seeds[first_word]).view(np.int64)),
        rows["id"].combine_chunks().cast(pa.int64()).take(pa.array(owner)), pa.array(at),
        pc.if_else(pa.array(known), pa.scalar(None, pa.binary()), packed),
        pa.array(np.where(known, np.diff(limits), 0)),
    ], ["seed", "doc_id", "at", "windows", "known"])


def _smallest(values: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest of every ``n`` consecutive values, and where the first such one is."""
    places, width = np.arange(len(values)), 1
    while width < n and len(values):
        step = min(width, n - width)
        later = values[step:] < values[:-step]
        places = np.where(later, places[step:], places[:-step])
        values = np.where(later, values[step:], values[:-step])
        width += step
    return values, places


def _match_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of which the first occurrence lies elsewhere; entries come in text order.

    A row that is repeated exactly has its first occurrences at its own places, so it is no
    copy of itself, however its blocks cut it. Of the seed that a batch ends in, the distinct
    windows so far are carried on with the place of each.
    """
    open_seed, seen, seen_places = None, np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    for batch in batches:
        if not batch.num_rows:
            continue
        known = pc.greater(batch.column("known"), 0)
        yield _factors(batch.filter(known), batch.filter(known).column("known").to_numpy(), None)
        batch = batch.filter(pc.invert(known))
        if not batch.num_rows:
            continue
        seeds, at = batch.column("seed").to_numpy(), batch.column("at").to_numpy()
        data, offsets = _window_bytes(batch.column("windows"))
        counts = np.diff(offsets)
        row = np.repeat(np.arange(len(seeds)), counts)
        keys = mixed(seeds.view(np.uint64)[row] ^ mixed(data))
        ids = batch.column("doc_id")
        owner = mixed(pc.fill_null(ids, -1).to_numpy().view(np.uint64) + ids.is_null().to_numpy(zero_copy_only=False))
        place = mixed((at[row] + np.arange(len(row)) - offsets[row]).view(np.uint64) ^ owner[row])
        order = np.argsort(keys, kind="stable")
        heads = np.flatnonzero(np.append(True, keys[order[1:]] != keys[order[:-1]]))
        distinct, first = keys[order[heads]], place[order[heads]]
        if seeds[0] == open_seed:
            earlier = np.minimum(np.searchsorted(seen, distinct), len(seen) - 1)
            first = np.where(seen[earlier] == distinct, seen_places[earlier], first)
        found = np.zeros(len(keys), bool)
        found[order] = place[order] != np.repeat(first, np.diff(np.append(heads, len(order))))

        mine = seeds[row[order[heads]]] == seeds[-1]
        if seeds[-1] != open_seed:
            seen, seen_places = seen[:0], seen_places[:0]
        seen, kept = np.unique(np.append(seen, distinct[mine]), return_index=True)
        seen_places = np.append(seen_places, first[mine])[kept]
        open_seed = seeds[-1]

        hit = np.flatnonzero(found)
        fresh = np.ones(len(hit), bool)
        fresh[1:] = (np.diff(hit) != 1) | (row[hit[1:]] != row[hit[:-1]])
        heads = np.flatnonzero(fresh)
        lengths = np.diff(np.append(heads, len(hit)))
        first = hit[heads]
        yield _factors(batch.take(pa.array(row[first])), lengths, first - offsets[row[first]])


def _window_bytes(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Window hashes of all entries, and where those of each entry begin."""
    offsets = np.frombuffer(packed.buffers()[1], np.int32)[packed.offset: packed.offset + len(packed) + 1]
    data = np.frombuffer(packed.buffers()[2], np.uint8)[offsets[0]: offsets[-1]].reshape(-1, _HASH_BYTES)
    hashes = np.zeros((len(data), 8), np.uint8)
    hashes[:, :_HASH_BYTES] = data
    return hashes.view("<u8").ravel(), (offsets - offsets[0]).astype(np.int64) // _HASH_BYTES


def _factors(rows: pa.RecordBatch, windows: np.ndarray, shift: np.ndarray | None) -> pa.RecordBatch:
    at = rows.column("at").to_numpy()
    first_word = (at & 0xFFFFFFFF) + (0 if shift is None else shift)
    return pa.RecordBatch.from_arrays(
        [rows.column("doc_id"), pa.array(at >> 32), pa.array(first_word), pa.array(windows.astype(np.int64))],
        ["doc_id", "version", "first_word", "windows"])


def _without_factors(texts: pa.Array, factors: pa.Array, min_words: int) -> pa.Array:
    kept, totals, removed = [], [], []
    for text, found in zip(texts, factors):
        raw = text.as_py().encode("utf-8") if text.is_valid else b""
        words = raw.split()
        covered = np.zeros(len(words) + 1, np.int64)
        if found.is_valid:
            first = found.values.field("first_word").to_numpy()
            np.add.at(covered, first, 1)
            np.add.at(covered, first + found.values.field("windows").to_numpy() + min_words - 1, -1)
        gone = np.cumsum(covered[:-1]) > 0
        if gone.any():
            stay = [w for w, g in zip(words, gone.tolist()) if not g]
        else:
            stay = words
        kept.append(b" ".join(stay).decode("utf-8"))
        totals.append(len(words))
        removed.append(len(words) - len(stay))
    return pa.StructArray.from_arrays([pa.array(kept, pa.string()), pa.array(totals, pa.int64()),
                                       pa.array(removed, pa.int64())], ["text", "n_words", "n_removed"])
