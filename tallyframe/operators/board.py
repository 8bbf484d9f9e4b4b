"""What the moves of all games tell about the board: distances, strong provinces, useful preparation.

Values compare without quotes, outer spaces and case throughout.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.spelling import normalized
from tallyframe.functions.text import decimal_value, parse_once
from tallyframe.operators.dealing import dealt
from tallyframe.session import checkpointed

# Turns before a move in which preparing orders are looked for; also the longest pattern.
TURNS_BEFORE = 3


def _moves(orders: DataFrame) -> DataFrame:
    """Moves between two named provinces with their outcome, repeated rows included."""
    return parse_once(orders.select(*[normalized(F.col(c)).alias(c) for c in ("unit_order", "location", "target", "success")])).where(
        (F.col("unit_order") == "move") & (F.col("location") != "") & (F.col("target") != ""))


def province_distances(orders: DataFrame) -> DataFrame:
    """Fewest moves from each province to each other one that can be reached by successful moves.

    A successful move from A to B makes a step from A to B, not back. Ways are extended by one
    step at a time, all at once; only pairs met for the first time go on, so the number of
    passes is that of the longest shortest way.
    """
    steps = checkpointed(_moves(orders).where((F.col("success") == "1") & (F.col("location") != F.col("target"))).select(
        F.col("location").alias("from_province"), F.col("target").alias("to_province")).distinct())
    newest = found = steps.withColumn("moves", F.lit(1))
    onward = steps.select(F.col("from_province").alias("over"), F.col("to_province").alias("next"))
    length = 1
    while not newest.isEmpty():
        length += 1
        further = newest.join(onward, newest["to_province"] == onward["over"]).select(
            "from_province", F.col("next").alias("to_province")).where("from_province <> to_province").distinct()
        newest = checkpointed(further.join(found, ["from_province", "to_province"], "left_anti").withColumn("moves", F.lit(length)))
        found = checkpointed(found.union(newest))
    return found


def province_strength(orders: DataFrame) -> DataFrame:
    """Provinces by their chance to withstand a move from a province of strength 0.

    Every move compares two provinces: it succeeds with the chance 1 / (1 + exp(-(h + s(location)
    - s(target)))). The strengths s and the attackers' advantage h are the likeliest ones, held back
    by half the sum of their squares, which also makes them unique. Moves are counted per pair and
    outcome first; the fit is a logistic regression over these counts.
    """
    counts = checkpointed(_moves(orders).where(F.col("success").isin("0", "1") & (F.col("location") != F.col("target"))).groupBy(
        "location", "target", F.col("success").cast("double").alias("label")).agg(F.count("*").cast("double").alias("moves")))
    provinces = counts.select(F.explode(F.array("location", "target")).alias("province")).distinct()
    provinces = checkpointed(provinces.select("province", F.row_number().over(Window.orderBy("province")).alias("at")))
    size, total = provinces.count() + 1, counts.agg(F.sum("moves")).first()[0]
    if not total:
        return counts.select(F.col("target").alias("province"), F.lit(0).cast("long").alias("attacks"), F.lit(0.0).alias("hold_rate"))

    # Each count goes in twice, once with sides and outcome swapped. That changes nothing in the
    # total, but the fit leaves out columns that are the same in all rows, as the advantage is.
    compared = F.udf(lambda a, b, side: SparseVector(size, {0: side, a: side, b: -side}), VectorUDT())
    rows = counts.join(provinces.withColumnRenamed("province", "location").withColumnRenamed("at", "from"), "location").join(
        provinces.withColumnRenamed("province", "target").withColumnRenamed("at", "to"), "target")
    model = LogisticRegression(
        weightCol="moves", regParam=1 / total, elasticNetParam=0.0, fitIntercept=False, standardization=False,
        tol=1e-12, maxIter=1000,
    ).fit(rows.select("*", F.explode(F.array(F.lit(1.0), F.lit(-1.0))).alias("side")).select(
        F.when(F.col("side") > 0, F.col("label")).otherwise(1 - F.col("label")).alias("label"),
        (F.col("moves") / 2).alias("moves"), compared("from", "to", "side").alias("features")))
    advantage, *strengths = model.coefficients.toArray().tolist()
    # One number per province, as many as the model itself holds.
    fitted = provinces.join(counts.sparkSession.createDataFrame(
        list(enumerate(strengths, 1)), "at int, strength double"), "at")
    attacks = counts.groupBy(F.col("target").alias("province")).agg(F.sum("moves").cast("long").alias("attacks"))
    return attacks.join(fitted, "province").select(
        "province", "attacks", (1 / (1 + F.exp(F.lit(advantage) - F.col("strength")))).alias("hold_rate"),
    ).orderBy(F.desc("hold_rate"), "province")


def order_patterns(orders: DataFrame) -> DataFrame:
    """How often moves succeed after each sequence of up to three earlier orders of the unit.

    A move follows a pattern if the unit had orders of these kinds in this sequence, each in a
    later turn, all within the three turns before; turns between may be skipped. A unit's turn
    counts once, as a success if any of its moves succeeded. Rows whose game or turn is no
    decimal integer are left out.
    """
    unit = ["game_id", "unit_id"]
    rows = parse_once(orders.select(
        decimal_value(normalized(F.col("game_id"))).alias("game_id"), normalized(F.col("unit_id")).alias("unit_id"),
        decimal_value(normalized(F.col("turn_num"))).alias("turn_num"), normalized(F.col("unit_order")).alias("unit_order"),
        F.coalesce(normalized(F.col("success")) == "1", F.lit(False)).alias("succeeded"),
    )).where("game_id is not null and turn_num is not null and unit_order is not null")
    # All orders of a unit meet in one task and are sorted once: by turn, then kind, successful ones first.
    same = Window.partitionBy(*unit, "turn_num", "unit_order").orderBy(F.desc("succeeded"))
    kinds = dealt(rows, orders.count(), *unit).withColumn("_repeat", F.row_number().over(same)).where("_repeat = 1")
    before = Window.partitionBy(*unit).orderBy("turn_num").rangeBetween(-TURNS_BEFORE, -1)
    moves = kinds.select("unit_order", "succeeded", "turn_num", F.collect_list(F.struct("turn_num", "unit_order")).over(before).alias("earlier"))

    def kinds_of(back: int) -> Column:
        """The kinds of orders so many turns ago, and null for leaving the turn out."""
        turn = F.filter("earlier", lambda order: order["turn_num"] == F.col("turn_num") - back)
        return F.concat(F.array(F.lit(None).cast("string")), turn["unit_order"])

    patterns = moves.where("unit_order = 'move'").select("succeeded", *[kinds_of(back).alias(f"back_{back}") for back in range(1, TURNS_BEFORE + 1)])
    sequences = F.array(F.array().cast("array<string>"))
    for back in range(TURNS_BEFORE, 0, -1):
        sequences = _extended(sequences, F.col(f"back_{back}"))
    return patterns.select("succeeded", F.explode(F.array_distinct(sequences)).alias("pattern")).groupBy("pattern").agg(
        F.count("*").alias("moves"), F.count_if("succeeded").alias("succeeded"), F.avg(F.col("succeeded").cast("int")).alias("success_rate"))


def _extended(sequences: Column, kinds: Column) -> Column:
    """Every sequence followed by every kind; null adds nothing."""
    return F.flatten(F.transform(sequences, lambda s: F.transform(kinds, lambda k: F.when(k.isNull(), s).otherwise(F.concat(s, F.array(k))))))
