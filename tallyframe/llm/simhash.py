"""Near-duplicate documents by SimHash and covering locality-sensitive hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.components import connected_components
from tallyframe.session import checkpointed

SHINGLE_WORDS = 3
MAX_BITS = 3
# Fingerprints of one table entry compared with each other by one task; larger
# entries are dealt to several tasks, which together still compare every pair.
BLOCK = 8192

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          max_bits: int = MAX_BITS, key_column: str | None = None) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of every document.

    Fingerprints that differ in at most ``max_bits`` bits are linked, and
    ``component_id`` is the smallest id reachable over links. A null text counts as
    empty, and all texts without a word share fingerprint zero, which links like
    any other. Rows with a null id get a component but never name one, unless no
    other row has their fingerprint; such a component is null.

    Where ids repeat or are missing, ``key_column`` names a number of each row's own. It is
    returned as ``row_key``, with ``kept``: true on exactly one row of each component, one
    with the smallest id (null ids come last).

    Equal fingerprints are merged first, so exact copies never meet in the search.
    Each distinct fingerprint is entered into ``2 ** (max_bits + 1) - 1`` tables
    under a masked copy of itself; the masks are built so that any two fingerprints
    within the radius agree on at least one of them, hence no link is missed.
    """
    key = [] if key_column is None else ["row_key"]
    prints = checkpointed(
        docs.select(F.col(id_column).cast("long").alias("doc_id"),
                    F.coalesce(text_column, F.lit("")).alias("text"),
                    *[F.col(key_column).cast("long").alias(k) for k in key])
        .mapInArrow(_fingerprint_rows, ", ".join(["doc_id long, print long", *[f"{k} long" for k in key]])))
    first_row = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("first_row")
    distinct = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"), *[first_row for _ in key])
    groups = connected_components(_links(distinct, max_bits), "print", "other").select(
        F.col("node").alias("print"), F.col("component").alias("root"))
    # Components are found over fingerprints; their name is the smallest document id.
    members = distinct.join(groups, "print", "left").withColumn("root", F.coalesce("root", "print"))
    named = members.join(members.groupBy("root").agg(
        F.min("first_id").alias("component_id"), *[F.min("first_row")["row_key"].alias("kept_key") for _ in key]), "root")
    return prints.join(named.select("print", "component_id", *["kept_key" for _ in key]), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id",
        *key, *[(F.col("row_key") == F.col("kept_key")).alias("kept") for _ in key])


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles; zero for a text without words."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    data = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - k + 1].tolist(), ends[k - 1:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(data[a:b], 42) for a, b in spans], ">u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i: i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def _fingerprint_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = np.array([simhash(t.as_buffer().to_pybytes()) for t in batch.column(1)], np.uint64)
        keys = batch.columns[2:]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64)), *keys],
                                         ["doc_id", "print", *["row_key"] * len(keys)])


def covering_masks(max_bits: int) -> list[int]:
    """Masks over 64 bits such that any ``max_bits`` positions lie outside one of them.

    Each position gets a non-zero vector of ``max_bits + 1`` bits, and there is one
    mask for each non-zero vector, made of the positions whose inner product with
    it is odd. ``max_bits`` vectors never span the whole space, so some mask avoids
    all of their positions.
    """
    vectors = range(1, 2 ** (max_bits + 1))
    return [sum(1 << i for i in range(64) if (v & vectors[i % len(vectors)]).bit_count() % 2)
            for v in vectors]


def _links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links (``print``, ``other``) that connect all fingerprints within the radius."""
    masks = [m - (1 << 64) if m >> 63 else m for m in covering_masks(max_bits)]
    entries = distinct.select("print", F.posexplode(F.array(
        *[F.col("print").bitwiseAND(F.lit(m)) for m in masks])).alias("table", "key"))
    # Most entries hold one fingerprint; count first and go on with the others.
    shared = entries.groupBy("table", "key").count().where("count > 1").select(
        "table", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    dealt = entries.join(shared, ["table", "key"]).withColumn(
        "block", F.pmod(F.xxhash64("print"), F.col("blocks")).cast("int"))
    pairs = dealt.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "table", "key", F.least("block", "with").alias("a"), F.greatest("block", "with").alias("b"), "print")
    keys = ["table", "key", "a", "b"]
    together = pairs.repartition(*keys).sortWithinPartitions(*keys)
    return together.select(F.xxhash64(*keys).alias("entry"), "print").mapInArrow(
        lambda batches: _link_entries(batches, max_bits), "print long, other long").distinct()


def _link_entries(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    entry, prints = np.zeros(0, np.int64), np.zeros(0, np.uint64)
    for batch in batches:
        entry = np.concatenate([entry, batch.column(0).to_numpy()])
        prints = np.concatenate([prints, batch.column(1).to_numpy().view(np.uint64)])
        whole = len(entry) - _last_run(entry)
        yield _linked(entry[:whole], prints[:whole], max_bits)
        entry, prints = entry[whole:], prints[whole:]
    yield _linked(entry, prints, max_bits)


def _last_run(entry: np.ndarray) -> int:
    """Length of the run of equal values at the end."""
    changes = np.flatnonzero(entry[1:] != entry[:-1])
    return len(entry) - (changes[-1] + 1 if len(changes) else 0)


def _linked(entry: np.ndarray, prints: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links of a spanning forest of each entry's fingerprints within the radius."""
    limits = np.flatnonzero(np.concatenate([[True], entry[1:] != entry[:-1], [True]])) if len(entry) else [0]
    found = []
    for a, b in zip(limits[:-1], limits[1:]):
        rest = prints[a:b]
        while len(rest) > 1:
            # Grow one component from its first member; what it reaches leaves the rest.
            front, rest = rest[:1], rest[1:]
            while len(front) and len(rest):
                near = np.bitwise_count(rest ^ front[0]) <= max_bits
                if near.any():
                    reached = rest[near]
                    found.append(np.stack([np.full(len(reached), front[0]), reached]))
                    front, rest = np.concatenate([front, reached]), rest[~near]
                front = front[1:]
    ends = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.uint64)
    return pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in ends], ["print", "other"])
