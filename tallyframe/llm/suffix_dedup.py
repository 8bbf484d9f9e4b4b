"""Removes every string of 200 bytes that occurs more than once in the corpus."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.words import byte_sums, mixed, pieces, text_bytes
from tallyframe.session import checkpointed

MIN_BYTES = 200

# Length of the strings by which equal windows find each other.
_SEED_BYTES = 32
# Different texts around one seed that are sorted together; seeds with more are dealt out in parts.
_MOST_VARIANTS = 1000
# Bytes whose suffixes are sorted together; names of triples must fit in 21 bits.
_SORTED_BYTES = 1 << 21

_CELLS = "doc_id long, version long, seed long, digest long, first long, size int, again boolean"
_RANGE = "seed long, digest long, low int, high int"


def deduplicated(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 min_bytes: int = MIN_BYTES) -> DataFrame:
    """``doc_id``, ``kept`` (the bytes that stay), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Texts are bytes in UTF-8. A byte goes if a string of ``min_bytes`` bytes that covers it
    also starts anywhere else, in another row or in the same one; all copies go, also the
    first. Rows repeated exactly are copies of each other, null texts are empty, null ids
    are ids like any other.
    """
    texts = _texts(docs, id_column, text_column)
    spans = repeated_spans(docs, id_column, text_column, min_bytes).groupBy("doc_id", "version").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"))
    same = texts["doc_id"].eqNullSafe(spans["doc_id"]) & (texts["version"] == spans["version"])
    cut = F.arrow_udf(_without_spans, "struct<kept:binary,n_bytes:bigint,n_removed:bigint,n_spans:bigint>")
    return texts.join(spans, same, "left").select(texts["doc_id"], cut("text", "spans").alias("cut")).select("doc_id", "cut.*")


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   min_bytes: int = MIN_BYTES) -> DataFrame:
    """Stretches of each text that are covered by repeated strings: ``doc_id``, ``version``, ``start``, ``end``.

    ``version`` is a checksum of the text; stretches may touch or overlap.

    Equal strings hold the same seed, their 32 bytes of smallest hash. Each text is cut
    into cells, stretches of string starts that share a seed; a seed that occurs once
    proves its strings unique, and only the other cells' texts are compared. A cell that
    holds its seed again further on is among these, as a string may follow itself. The texts of
    a seed meet in one task, which sorts all their suffixes by the difference-cover
    algorithm (:func:`suffix_order`) and compares the first bytes of neighbours. Equal
    cells are one text with a number of copies. A seed with over a thousand different
    texts, as in large groups of near copies, is dealt out in parts; strings that are
    unique in their part are then looked up in the others by a 128-bit hash.
    """
    texts = _texts(docs, id_column, text_column)
    cells = texts.mapInArrow(lambda batches: _cut_cells(batches, min_bytes), _CELLS)
    common = cells.groupBy("seed").agg(F.count("*").alias("cells"), F.max("again").alias("again")).where("cells > 1 or again")
    cells = checkpointed(cells.join(common.select("seed"), "seed"))
    place = F.min(F.struct("doc_id", "version", "first", "size"))
    variants = cells.groupBy("seed", "digest").agg(F.count("*").alias("copies"), place.alias("place"))
    seeds = variants.groupBy("seed").agg(F.count("*").alias("variants"))
    variants = variants.join(seeds, "seed")

    parts = F.ceil(F.col("variants") / _MOST_VARIANTS)
    strings = _strings(texts, variants.where("variants > 1 or copies = 1").withColumn("parts", parts), min_bytes)
    # A fixed number of partitions, as sorting suffixes costs far more than reading them.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    strings = strings.repartition(tasks, "seed", "part").sortWithinPartitions("seed", "part")
    ranges = strings.mapInArrow(lambda batches: _compare_suffixes(batches, min_bytes), _RANGE)
    across = _ranges_across_parts(strings.where("parts > 1"), min_bytes)
    alike = variants.where("variants = 1 and copies > 1").select(
        "seed", "digest", F.lit(0).alias("low"), (F.col("place.size") - 1).alias("high"))
    found = ranges.unionByName(across).unionByName(alike)
    return cells.join(found, ["seed", "digest"]).select(
        "doc_id", "version", (F.col("first") + F.col("low")).alias("start"),
        (F.col("first") + F.col("high") + min_bytes).alias("end"))


def _strings(texts: DataFrame, variants: DataFrame, min_bytes: int) -> DataFrame:
    """The text of each different cell, read from one of its places."""
    cuts = variants.groupBy("place.doc_id", "place.version").agg(F.collect_list(
        F.struct("seed", "digest", "copies", "parts", F.pmod("digest", "parts").alias("part"), "place.first", "place.size"),
    ).alias("cuts"))
    same = texts["doc_id"].eqNullSafe(cuts["doc_id"]) & (texts["version"] == cuts["version"])
    return texts.join(cuts, same).select(texts["doc_id"], texts["version"], "text", "cuts").mapInArrow(
        lambda batches: _cut_strings(batches, min_bytes), "seed long, digest long, copies long, parts long, part long, string binary")


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text")).withColumn("version", F.xxhash64("text"))


def _cut_cells(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, texts in pieces(batch.column(1)):
            data, bounds = text_bytes(texts)
            doc = np.repeat(np.arange(len(texts)), np.diff(bounds))
            starts = np.flatnonzero(bounds[doc + 1] - np.arange(len(data)) >= min_bytes)
            if not len(starts):
                continue
            sums, back = byte_sums(data)
            grams = mixed((sums[_SEED_BYTES:] - sums[:-_SEED_BYTES]) * back[: len(data) - _SEED_BYTES + 1])
            seeds = _smallest(grams, min_bytes - _SEED_BYTES + 1)[starts]
            fresh = np.ones(len(starts), bool)
            fresh[1:] = (seeds[1:] != seeds[:-1]) | (np.diff(starts) != 1)
            heads = np.flatnonzero(fresh)
            # Starts of a cell lie less than min_bytes apart; monotonous texts are cut more often.
            since = np.arange(len(starts)) - np.repeat(heads, np.diff(np.append(heads, len(starts))))
            heads = np.flatnonzero(since % (min_bytes - 1) == 0)
            sizes = np.diff(np.append(heads, len(starts)))
            first = starts[heads]
            end = first + sizes + min_bytes - 1
            # The seed of the string before begins where that string does, yet this one holds it too.
            again = np.append(False, (grams[starts[:-1]] == seeds[:-1]) & (seeds[1:] == seeds[:-1]))
            again[heads] = False
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(row, len(texts)).take(pa.array(doc[first])),
                batch.column(2).slice(row, len(texts)).take(pa.array(doc[first])),
                pa.array(seeds[heads].view(np.int64)), pa.array(mixed((sums[end] - sums[first]) * back[first]).view(np.int64)),
                pa.array(first - bounds[doc[first]]), pa.array(sizes.astype(np.int32)),
                pa.array(np.logical_or.reduceat(again, heads)),
            ], ["doc_id", "version", "seed", "digest", "first", "size", "again"])


def _cut_strings(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    last = None
    for batch in batches:
        for row in range(batch.num_rows):
            # Rows repeated exactly come one after the other; one gives all texts.
            key = (batch.column(0)[row].as_py(), batch.column(1)[row].as_py())
            if key == last:
                continue
            last, text, cuts = key, batch.column(2)[row].as_py(), batch.column(3)[row].values
            first, size = cuts.field("first").to_numpy(), cuts.field("size").to_numpy()
            strings = [text[a:b] for a, b in zip(first.tolist(), (first + size + min_bytes - 1).tolist())]
            names = ["seed", "digest", "copies", "parts", "part"]
            yield pa.RecordBatch.from_arrays([*[cuts.field(name) for name in names], pa.array(strings, pa.binary())],
                                             [*names, "string"])


def _smallest(values: np.ndarray, n: int) -> np.ndarray:
    """Smallest of every ``n`` consecutive values."""
    width = 1
    while width < n:
        step = min(width, n - width)
        values = np.minimum(values[:-step], values[step:])
        width += step
    return values


def _compare_suffixes(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """First and last repeated string of each cell; all cells of a part of a seed are compared together."""
    held = None
    for batch in batches:
        held = batch if held is None else pa.concat_batches([held, batch])
        while True:
            _, offsets = text_bytes(held.column("string"))
            full = int(np.searchsorted(offsets, _SORTED_BYTES))
            seeds, parts = (held.column(name).to_numpy() for name in ("seed", "part"))
            ends = np.flatnonzero((seeds[1:] != seeds[:-1]) | (parts[1:] != parts[:-1])) + 1
            ends = ends[ends <= full]
            if full >= held.num_rows or not len(ends):
                break
            yield _repeated_ranges(held.slice(0, ends[-1]), min_bytes)
            held = held.slice(ends[-1])
    if held is not None and held.num_rows:
        yield _repeated_ranges(held, min_bytes)


def _repeated_ranges(cells: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    data, offsets = text_bytes(cells.column("string"))
    lengths = np.diff(offsets)
    cell = np.repeat(np.arange(len(lengths)), lengths)
    # Every text ends in a separator of its own, so no common prefix runs past an end.
    joined = np.zeros(len(data) + len(lengths), np.int64)
    joined[np.arange(len(data)) + cell] = data.astype(np.int64) + len(lengths) + 1
    joined[offsets[1:] + np.arange(len(lengths))] = np.arange(len(lengths)) + 1
    order = suffix_order(joined, min_bytes)

    owner = np.repeat(np.arange(len(lengths)), lengths + 1)
    inside = np.arange(len(joined)) - (offsets[:-1] + np.arange(len(lengths)))[owner]
    is_start = lengths[owner] - inside >= min_bytes
    order = order[is_start[order]]
    a, b = order[:-1], order[1:]
    for ahead in range(min_bytes):
        same = joined[a + ahead] == joined[b + ahead]
        a, b = a[same], b[same]
    repeated = np.zeros(len(joined), bool)
    repeated[a] = repeated[b] = True
    repeated |= is_start & (cells.column("copies").to_numpy() > 1)[owner]

    hits = np.flatnonzero(repeated)
    found, heads = np.unique(owner[hits], return_index=True)
    tails = np.append(heads[1:], len(hits)) - 1
    rows = cells.select(["seed", "digest"]).take(pa.array(found))
    return pa.RecordBatch.from_arrays(
        [*rows.columns, *[pa.array(inside[hits[place]].astype(np.int32)) for place in (heads, tails)]],
        ["seed", "digest", "low", "high"])


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, sorted by at least their first ``depth`` symbols.

    Symbols are numbers from 1 to below 2**21. The suffixes at places 1 and 2 modulo 3 are
    sorted first: their triples are sorted and numbered, and the numbers form a shorter
    sequence that is sorted the same way, until all numbers differ or reach ``depth``
    symbols far. The other suffixes follow from one symbol and the order after it, and
    both orders are merged.
    """
    n = len(symbols)
    padded = np.append(symbols, np.zeros(6 - n % 3, np.int64))
    size = len(padded) - 3
    sample = np.append(np.arange(1, size, 3), np.arange(2, size, 3))
    names, count = _numbered(padded[sample] << 42 | padded[sample + 1] << 21 | padded[sample + 2])
    if count == len(sample) or depth <= 3:
        by_rank = np.argsort(names, kind="stable")
        ranks = names + 1
    else:
        by_rank = suffix_order(names + 1, -(-depth // 3))
        ranks = np.empty(len(sample), np.int64)
        ranks[by_rank] = np.arange(1, len(sample) + 1)
    rank = np.zeros(len(padded), np.int64)
    rank[sample] = ranks
    sampled = sample[by_rank]

    one = padded << 21 | np.append(rank[1:], 0)
    two = padded << 42 | np.append(padded[1:], 0) << 21 | np.append(rank[2:], [0, 0])
    others = np.arange(0, size, 3)
    others = others[np.argsort(one[others], kind="stable")]
    before = np.searchsorted(one[sampled[sampled % 3 == 1]], one[others]) + np.searchsorted(
        np.sort(two[sampled[sampled % 3 == 2]]), two[others])
    merged = np.full(size, -1)
    # Suffixes alike in their first symbols may count differently; they stay side by side.
    merged[np.arange(len(others)) + np.maximum.accumulate(before)] = others
    merged[merged < 0] = sampled
    return merged[merged < n]


def _numbered(keys: np.ndarray) -> tuple[np.ndarray, int]:
    """Number of each key in sorted order, equal keys alike, and how many differ."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    steps = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
    numbers = np.empty(len(keys), np.int64)
    numbers[order] = steps
    return numbers, int(steps[-1]) + 1


def _ranges_across_parts(strings: DataFrame, min_bytes: int) -> DataFrame:
    """The same ranges for strings that are unique in their part but occur in another part of the seed."""
    windows = strings.mapInArrow(lambda batches: _hash_windows(batches, min_bytes),
                                 "seed long, window long, times long, digest long, at int")
    repeated = windows.groupBy("seed", "window").agg(F.sum("times").alias("times")).where("times > 1").drop("times")
    return windows.where("digest is not null").join(repeated, ["seed", "window"]).groupBy("seed", "digest").agg(
        F.min("at").alias("low"), F.max("at").alias("high"))


def _hash_windows(batches: Iterator[pa.RecordBatch], min_bytes: int) -> Iterator[pa.RecordBatch]:
    """Each different string once; with its cell and place if nothing here covers it."""
    for batch in batches:
        for row, texts in pieces(batch.column("string")):
            data, offsets = text_bytes(texts)
            sums, back = byte_sums(data)
            sizes = np.diff(offsets) - min_bytes + 1
            first = np.cumsum(sizes) - sizes
            cell = np.repeat(np.arange(len(texts)), sizes)
            at = np.arange(len(cell)) - first[cell]
            start = offsets[cell] + at
            hashes = mixed((sums[start + min_bytes] - sums[start]) * back[start])
            cells = batch.slice(row, len(texts))
            copies = cells.column("copies").to_numpy()[cell]
            seeds = cells.column("seed").to_numpy()[cell]

            order = np.lexsort((hashes, seeds))
            fresh = np.append(True, (hashes[order[1:]] != hashes[order[:-1]]) | (seeds[order[1:]] != seeds[order[:-1]]))
            heads = np.flatnonzero(fresh)
            times = np.add.reduceat(copies[order], heads)
            repeated = np.zeros(len(cell), bool)
            repeated[order] = np.repeat(times > 1, np.diff(np.append(heads, len(order))))
            # What lies between the first and the last repeated string of a cell is covered.
            low = np.minimum.reduceat(np.where(repeated, at, len(data)), first)[cell]
            high = np.maximum.reduceat(np.where(repeated, at, -1), first)[cell]
            one = order[heads]
            is_open = pa.array((at[one] < low[one]) | (at[one] > high[one]))
            digests = cells.column("digest").take(pa.array(cell[one]))
            yield pa.RecordBatch.from_arrays([
                pa.array(seeds[one]), pa.array(hashes[one].view(np.int64)), pa.array(times),
                pc.if_else(is_open, digests, pa.scalar(None, pa.int64())), pa.array(at[one].astype(np.int32)),
            ], ["seed", "window", "times", "digest", "at"])


def _without_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    kept, totals, removed, counts = [], [], [], []
    for text, found in zip(texts, spans):
        raw = text.as_py()
        parts, end, gone, runs = [], 0, 0, 0
        if found.is_valid:
            starts, ends = (found.values.field(name).to_numpy() for name in ("start", "end"))
            order = np.argsort(starts, kind="stable")
            for start, stop in zip(starts[order].tolist(), ends[order].tolist()):
                if start > end or not runs:
                    parts.append(raw[end:start])
                    runs += 1
                    end = start
                gone += max(0, stop - end)
                end = max(end, stop)
        kept.append(b"".join([*parts, raw[end:]]))
        totals.append(len(raw))
        removed.append(gone)
        counts.append(runs)
    return pa.StructArray.from_arrays(
        [pa.array(kept, pa.binary()), *[pa.array(numbers, pa.int64()) for numbers in (totals, removed, counts)]],
        ["kept", "n_bytes", "n_removed", "n_spans"])
