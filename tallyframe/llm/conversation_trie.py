"""The tree of conversation openings: one node per distinct sequence of first turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import checkpointed

# Turns of a conversation that are grouped at once; longer ones go on in further blocks.
BLOCK_TURNS = 8

_ENDS_SCHEMA = "key_a long, key_b long, ends_sha256 string"


def prefix_nodes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the tree that the conversations' openings form.

    ``turns`` holds ``conv_id``, ``turn`` (null first), ``role`` and ``text`` (null counts
    as empty); equal turn numbers are ordered by role, then by a digest of the text.
    ``conversations`` may name all ``conv_id`` values, so that those without a turn
    count; repeats in it do not matter, and null ids are left out of both.

    Each distinct sequence of first ``depth`` turns is a node; the root has depth 0. Its
    members are the conversations that begin with it. Returns ``conv_id`` (smallest
    member; with ``depth`` it names the node), ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes at or below), ``saved_tokens`` (code
    points that the node and all below it store once instead of once per member) and
    ``ends_sha256`` (digest of the ids that end here, ascending, joined by commas).
    Without conversations there is no node.

    The turns of a block are columns, and one ROLLUP over them aggregates every prefix.
    All blocks are grouped together, each under the digest of the turns before it, so
    long conversations take no further passes. Sums over subtrees need none either: a
    node belongs to its smallest member, which then owns the rest of its own path, so
    what lies below a node is a sum over its members.
    """
    numbered = checkpointed(_numbered(turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), _turn_id().alias("id"),
    ).where("conv_id is not null")))
    ids = numbered.select("conv_id") if conversations is None else numbered.select("conv_id").union(
        conversations.select(F.col("conv_id").cast("long")).where("conv_id is not null"))
    blocks = checkpointed(_blocks(numbered, ids.distinct()))

    nodes = checkpointed(_rolled_up(blocks))
    children = nodes.where("depth > 0").groupBy("parent_a", "parent_b").agg(F.count("*").alias("n_children"))
    children = children.select(F.col("parent_a").alias("key_a"), F.col("parent_b").alias("key_b"), "n_children")
    nodes = checkpointed(nodes.join(children, ["key_a", "key_b"], "left").withColumn(
        "n_children", F.coalesce("n_children", F.lit(0))))

    # What each conversation owns: its path from the first node of which it is the smallest member.
    first = F.min(F.struct("depth", "before", "parent_a", "parent_b"))
    owned = nodes.groupBy("conv_id").agg(first.alias("first"), F.count_if(F.col("n_children") == 0).alias("leaves"))
    lengths = blocks.groupBy("conv_id").agg(F.sum("chars").alias("chars"))
    shares = checkpointed(lengths.join(owned, "conv_id", "left").select(
        "conv_id", F.coalesce("first.before", "chars").alias("shared"), F.coalesce("leaves", F.lit(0)).alias("leaves"),
        "first"))
    sums = _rolled_up(blocks.join(shares.select("conv_id", "shared", "leaves"), "conv_id"), "shared", "leaves")

    owners = shares.where("first is not null").select(
        F.col("conv_id").alias("owner"), F.col("shared").alias("own_shared"), F.col("first.depth").alias("from_depth"),
        "first.parent_a", "first.parent_b")
    above = nodes.select(F.col("key_a").alias("parent_a"), F.col("key_b").alias("parent_b"),
                         F.col("conv_id").alias("above"))
    owners = owners.join(above, ["parent_a", "parent_b"], "left").drop("parent_a", "parent_b")
    parent = F.when(F.col("depth") > F.col("from_depth"), F.col("conv_id")).when(F.col("depth") > 0, F.col("above"))
    shared_by_others = F.col("sum_shared") - F.col("own_shared") - (F.col("n_convs") - 1) * F.col("before")
    return (
        sums.join(nodes.select("key_a", "key_b", "n_children"), ["key_a", "key_b"])
        .join(owners, F.col("conv_id") == F.col("owner"))
        .join(_ends(blocks), ["key_a", "key_b"], "left")
        .select(
            "conv_id", F.col("depth").cast("long").alias("depth"), parent.alias("parent_conv_id"), "n_convs", "n_children",
            F.col("sum_leaves").alias("n_leaves"), shared_by_others.alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )


def _turn_id() -> Column:
    """A turn as a value of fixed size: digest of role and text, and the text's code points."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    # The length in front keeps ("ab", "c") and ("a", "bc") apart.
    named = F.concat_ws(" ", F.length(role).cast("string"), role, text)
    return F.struct(role.alias("role"), F.unhex(F.md5(named.cast("binary"))).alias("digest"),
                    F.length(text).cast("long").alias("chars"))


def _numbered(turns: DataFrame) -> DataFrame:
    """Add ``place``, the number of a turn in its conversation from 0.

    The turns are sorted over ranges, so a conversation may spread over many tasks; the
    rows before each range are counted and added.
    """
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("id")]
    ranged = checkpointed(turns.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "conv_id", F.struct("id.digest", "id.chars").alias("id"), F.spark_partition_id().alias("part"),
        F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("row")))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range.
    before = ranged.groupBy("part").agg(F.count("*").alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    rows = ranged.join(F.broadcast(before), "part").select("conv_id", "id", (F.col("before") + F.col("row")).alias("at"))
    starts = rows.groupBy("conv_id").agg(F.min("at").alias("start"))
    return rows.join(starts, "conv_id").select("conv_id", "id", (F.col("at") - F.col("start")).alias("place"))


def _mark(place: Column, digest: Column, salt: int) -> Column:
    """Hash of a turn at its place; all marks of a prefix combined by XOR name the prefix."""
    return F.when(digest.isNotNull(), F.xxhash64(place, digest, F.lit(salt))).otherwise(F.lit(0))


def _blocks(numbered: DataFrame, ids: DataFrame) -> DataFrame:
    """One row per conversation and block: its turns as columns and what comes before it.

    Every conversation has a block 0. Blocks are summed up in stretches of 1024 first,
    so that what precedes each is found without sorting a conversation in one task.
    """
    columns = [F.max(F.when(F.col("place") % BLOCK_TURNS == i, F.col("id"))).alias(f"t{i + 1}") for i in range(BLOCK_TURNS)]
    totals = {
        "mark_a": F.bit_xor(_mark(F.col("place"), F.col("id.digest"), 1)),
        "mark_b": F.bit_xor(_mark(F.col("place"), F.col("id.digest"), 2)), "chars": F.sum("id.chars"),
    }
    block = numbered.withColumn("block", F.floor(F.col("place") / BLOCK_TURNS)).groupBy("conv_id", "block").agg(
        *columns, *[total.alias(name) for name, total in totals.items()])
    block = ids.withColumn("block", F.lit(0).cast("long")).join(block, ["conv_id", "block"], "full").withColumn(
        "stretch", F.shiftright("block", 10)).fillna(0, list(totals))
    combined = {"mark_a": F.bit_xor, "mark_b": F.bit_xor, "chars": F.sum}

    def earlier(keys: list[str], order: str, prefix: str) -> list[Column]:
        window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return [F.coalesce(combine(name).over(window), F.lit(0)).alias(prefix + name) for name, combine in combined.items()]

    stretches = block.groupBy("conv_id", "stretch").agg(*[combine(name).alias(name) for name, combine in combined.items()])
    stretches = stretches.select("conv_id", "stretch", *earlier(["conv_id"], "stretch", "far_"))
    return (
        block.select("*", *earlier(["conv_id", "stretch"], "block", "near_"))
        .join(stretches, ["conv_id", "stretch"])
        .select("conv_id", "block", "chars", *[f"t{i + 1}" for i in range(BLOCK_TURNS)],
                F.col("near_mark_a").bitwiseXOR(F.col("far_mark_a")).alias("prior_a"),
                F.col("near_mark_b").bitwiseXOR(F.col("far_mark_b")).alias("prior_b"),
                (F.col("near_chars") + F.col("far_chars")).alias("prior_chars"))
    )


def _rolled_up(blocks: DataFrame, *summed: str) -> DataFrame:
    """All prefixes: ``key_a``/``key_b`` name a node, ``before`` counts code points ahead of its last turn."""
    turns = [f"t{i + 1}" for i in range(BLOCK_TURNS)]
    sums = "".join(f", sum({name}) AS sum_{name}" for name in summed)
    groups = blocks.sparkSession.sql(f"""
        SELECT block, prior_a, prior_b, prior_chars, {", ".join(turns)}, {BLOCK_TURNS} - bit_count(grouping_id()) AS level,
               min(conv_id) AS conv_id, count(*) AS n_convs {sums}
        FROM {{blocks}} GROUP BY block, prior_a, prior_b, prior_chars, ROLLUP ({", ".join(turns)})
        """, blocks=blocks)
    # A conversation that ends inside the block has no turn at the deeper levels.
    real = F.when(F.col("level") > 0, F.get(F.array(*turns), F.col("level") - 1).isNotNull()).otherwise(F.col("block") == 0)
    first = F.col("block") * BLOCK_TURNS

    def key(salt: int, prior: str, level: Column) -> Column:
        marks = F.col(prior)
        for i, turn in enumerate(turns):
            marks = marks.bitwiseXOR(F.when(level > i, _mark(first + i, F.col(f"{turn}.digest"), salt)).otherwise(F.lit(0)))
        return marks

    level = F.col("level")
    before = F.col("prior_chars")
    for i, turn in enumerate(turns):
        before = before + F.when(level - 1 > i, F.coalesce(F.col(f"{turn}.chars"), F.lit(0))).otherwise(F.lit(0))
    return groups.where(real).select(
        key(1, "prior_a", level).alias("key_a"), key(2, "prior_b", level).alias("key_b"),
        key(1, "prior_a", level - 1).alias("parent_a"), key(2, "prior_b", level - 1).alias("parent_b"),
        (first + level).alias("depth"), before.alias("before"), "conv_id", "n_convs", *[f"sum_{name}" for name in summed])


def _ends(blocks: DataFrame) -> DataFrame:
    """Digest of the ids that end at each node.

    Ids are first joined into pieces of at most 1024; the digest then runs over the
    pieces of a node in order and holds one batch of them at a time.
    """
    keys = []
    for salt, prior in ((1, "prior_a"), (2, "prior_b")):
        key = F.col(prior)
        for i in range(BLOCK_TURNS):
            key = key.bitwiseXOR(_mark(F.col("block") * BLOCK_TURNS + i, F.col(f"t{i + 1}.digest"), salt))
        keys.append(key)
    last = blocks.groupBy("conv_id").agg(F.max(F.struct(F.col("block"), keys[0].alias("key_a"), keys[1].alias("key_b"))).alias("end"))
    pieces = last.groupBy("end.key_a", "end.key_b", F.shiftright("conv_id", 10).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    return pieces.repartition("key_a", "key_b").sortWithinPartitions("key_a", "key_b", "piece").select(
        "key_a", "key_b", "ids").mapInArrow(_digests, _ENDS_SCHEMA)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_key, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*[column.to_pylist() for column in batch.columns]):
            if (a, b) == open_key:
                digest.update(b"," + ids.encode())
                continue
            if open_key is not None:
                done.append((*open_key, digest.hexdigest()))
            open_key, digest = (a, b), hashlib.sha256(ids.encode())
        yield _rows(done)
    if open_key is not None:
        yield _rows([(*open_key, digest.hexdigest())])


def _rows(done: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*done)) or [(), (), ()]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                                       pa.array(columns[2], pa.string())], ["key_a", "key_b", "ends_sha256"])
