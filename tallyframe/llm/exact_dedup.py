"""Exact duplicates by sorting the contents of all texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.words import SPACE_PATTERN
from tallyframe.session import checkpointed

_RUNS_SCHEMA = "doc_id long, digest string, part int, run long, first boolean, edge int, edge_text binary"


def content_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   key_column: str | None = None) -> DataFrame:
    """One row per document with the group of equal texts it belongs to.

    Texts are equal when identical after replacing each run of white space by one
    space; a null text counts as empty. Returns ``doc_id``, ``keep_id`` (smallest
    id of the group), ``group_size``, ``kept`` (true on exactly one row of each
    group, one with the smallest id; null ids come last) and ``text_sha256`` of
    the normalised text. Where ids repeat or are missing, ``key_column`` names a number
    of each row's own, returned as ``row_key``, that tells which row is the kept one.

    The contents are sorted over the whole cluster: splitters sampled from the
    rows cut the order (first characters, digest, id) into ranges, each range is
    sorted, and every text is compared in full with the one before it. As the id
    is part of the order, a text that fills a third of the corpus spreads over
    many ranges; what meets at the range limits is compared and joined afterwards.
    """
    text = F.regexp_replace(F.coalesce(text_column, F.lit("")), SPACE_PATTERN, " ")
    key = [] if key_column is None else ["row_key"]
    ordered = (
        docs.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"),
                    *[F.col(key_column).cast("long").alias(k) for k in key])
        .select("doc_id", "text", *key, F.sha2(F.col("text").cast("binary"), 256).alias("digest"))
        .withColumn("opening", F.substring("text", 1, 16))
        .repartitionByRange("opening", "digest", F.col("doc_id").asc_nulls_last())
        .sortWithinPartitions("opening", "digest", F.col("doc_id").asc_nulls_last())
        .select("doc_id", F.col("text").cast("binary").alias("text"), "digest", *key)
    )
    runs = checkpointed(ordered.mapInArrow(_mark_runs, ", ".join([_RUNS_SCHEMA, *[f"{k} long" for k in key]])))

    # At most two rows per range: its first and its last text. They are put in order
    # without their texts; a text is compared with the one before it where the digests agree.
    # Neighbours that are equal belong to one group, whose number is that of the earliest run.
    order = Window.orderBy("part", "edge")
    ends = runs.where("edge is not null")
    texts = ends.select(F.struct("part", "edge").alias("place"), F.col("edge_text").alias("text"))
    ordered_ends = ends.select("part", "run", "edge", "digest", F.lag(F.struct("digest", "part", "edge")).over(order).alias("before"))
    equal = (
        ordered_ends.where("digest = before.digest")
        .select(F.struct("part", "edge").alias("place"), F.struct("before.part", "before.edge").alias("place_before"))
        .join(texts, "place")
        .join(texts.select(F.col("place").alias("place_before"), F.col("text").alias("text_before")), "place_before")
        .where("text = text_before").select("place.*")
    )
    edges = (
        ordered_ends.join(equal.withColumn("same", F.lit(True)), ["part", "edge"], "left")
        .withColumn("source", F.last(F.when(F.col("same").isNull(), F.struct("part", "run")), True).over(order))
        .where("same and part <> source.part")
        .select("part", "run", F.struct("source.part", "source.run").alias("source")).distinct()
    )
    rows = (
        runs.drop("edge", "edge_text").join(F.broadcast(edges), ["part", "run"], "left")
        .select("doc_id", "digest", F.coalesce("source", F.struct("part", "run")).alias("content"),
                (F.col("first") & F.col("source").isNull()).alias("kept"), *key)
    )
    # Grouping and joining on the same column would share one shuffle, which pins a
    # group to one task; joining on the parts lets adaptive execution split large groups.
    groups = rows.groupBy("content").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    return rows.select("*", "content.*").join(groups.select("*", "content.*").drop("content"), ["part", "run"]).select(
        "doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"), *key)


def _mark_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal texts in one sorted range; keep the text of its two ends."""
    part, run, before, held = TaskContext.get().partitionId(), -1, None, None
    for batch in batches:
        if not batch.num_rows:
            continue
        ids, texts, digests, *keys = batch.columns
        earlier = pa.concat_arrays([pa.array([before], texts.type), texts.slice(0, len(texts) - 1)])
        first = pc.invert(pc.fill_null(pc.equal(texts, earlier), False))
        runs = pc.add(pc.cumulative_sum(first.cast(pa.int64())), run)
        rows = _run_rows([ids, digests, pa.array([part] * len(ids), pa.int32()), runs, first], keys)
        if held is None:
            yield _with_edge(rows.slice(0, 1), 0, texts[0].as_py())
            rows = rows.slice(1)
        else:
            yield held
        yield rows.slice(0, max(0, rows.num_rows - 1))
        held, before, run = rows.slice(max(0, rows.num_rows - 1)), texts[-1].as_py(), runs[-1].as_py()
    if held is not None and held.num_rows:
        yield _with_edge(held, 1, before)


def _with_edge(rows: pa.RecordBatch, edge: int, text: bytes) -> pa.RecordBatch:
    return _run_rows(rows.columns[:5], rows.columns[7:], edge, text)


def _run_rows(columns: list[pa.Array], keys: list[pa.Array], edge: int | None = None, text: bytes | None = None) -> pa.RecordBatch:
    n = len(columns[0])
    return pa.RecordBatch.from_arrays(
        [*columns, pa.array([edge] * n, pa.int32()), pa.array([text] * n, pa.binary()), *keys],
        ["doc_id", "digest", "part", "run", "first", "edge", "edge_text", *["row_key"] * len(keys)])
