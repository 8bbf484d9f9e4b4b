"""Counts and groupings over game orders.

Values are compared as stored unless a function says otherwise: with quotes
kept, ``"Holland"``, ``Holland`` and ``"holland"`` are three different targets.
An order counts only when its game id is present, so a group can show 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.functions.spelling import normalized, normalized_literal, unquoted_pair
from tallyframe.functions.text import decimal_value, is_decimal
from tallyframe.operators.dealing import dealt
from tallyframe.schemas import DEFAULT_TARGET, DEFAULT_TARGET_QUOTED, ORDER_COLUMNS


def filter_by_target(orders: DataFrame, target: str = DEFAULT_TARGET_QUOTED) -> DataFrame:
    """Orders whose target equals ``target`` character for character; null never matches."""
    return orders.where(F.col("target") == F.lit(target))


def order_counts(orders: DataFrame) -> DataFrame:
    """Orders with a game id per (location, target), null a value of its own."""
    return orders.groupBy("location", "target").agg(F.count("game_id").alias("order_count"))


def orders_into_target(orders: DataFrame, target: str = DEFAULT_TARGET_QUOTED) -> DataFrame:
    """Orders into one province per origin location, by location in code-point order, null first.

    The filter runs first and reaches the scan as a pushed predicate.
    """
    return (
        filter_by_target(orders, target)
        .groupBy("location")
        .agg(F.count("game_id").alias("order_count"))
        .select("location", F.lit(target).alias("target"), "order_count")
        .orderBy(F.asc_nulls_first("location"))
    )


def orders_into_target_normalized(orders: DataFrame, target: str = DEFAULT_TARGET) -> DataFrame:
    """Orders into a province per origin with spellings normalised on both sides.

    Quotes are stripped, surrounding spaces trimmed and case folded, so every
    stored spelling of the province and of the location counts together.
    """
    wanted = normalized_literal(target)
    return (
        orders.where(normalized(F.col("target")) == F.lit(wanted))
        .groupBy(normalized(F.col("location")).alias("location"))
        .agg(F.count("game_id").alias("order_count"))
        .orderBy(F.asc_nulls_first("location"))
    )


def group_orders(orders: DataFrame, target: str = DEFAULT_TARGET_QUOTED) -> DataFrame:
    """Whole order rows of one target as a sorted bag per (location, target).

    Identical rows are counted first and the bag is rebuilt from the distinct
    rows and their counts, so repeated rows travel once through the shuffle.
    """
    row = F.struct(*[F.col(c) for c in ORDER_COLUMNS])
    distinct_rows = (
        filter_by_target(orders, target)
        .groupBy(*ORDER_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("location", "target", F.struct(row.alias("order"), F.col("_n")).alias("_c"))
    )
    return (
        distinct_rows.groupBy("location", "target")
        .agg(F.sort_array(F.collect_list("_c")).alias("_cs"), F.sum(F.col("_c._n")).alias("order_rows"))
        .select(
            "location", "target",
            F.flatten(F.transform("_cs", lambda c: F.array_repeat(c["order"], c["_n"].cast("int")))).alias("orders"),
            F.col("order_rows").cast("bigint"),
        )
    )


def distinct_game_orders(orders: DataFrame) -> DataFrame:
    """Distinct order rows over all nine columns (nulls equal) with their number of copies."""
    return dealt(orders, orders.count(), *ORDER_COLUMNS).groupBy(*ORDER_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def orders_per_game_turn(orders: DataFrame) -> DataFrame:
    """Orders, successes and distinct units per (game, turn) on normalised values.

    Each value loses one surrounding pair of quotes and its surrounding spaces.
    Rows whose game id or turn is then not a decimal integer are left out.
    """
    game = unquoted_pair(F.col("game_id"))
    turn = unquoted_pair(F.col("turn_num"))
    staged = orders.select(
        F.when(is_decimal(game), game.try_cast("bigint")).alias("game_id"),
        F.when(is_decimal(turn), turn.try_cast("int")).alias("turn_num"),
        (unquoted_pair(F.col("success")) == "1").alias("_ok"),
        unquoted_pair(F.col("unit_id")).alias("_unit"),
    ).where(F.col("game_id").isNotNull() & F.col("turn_num").isNotNull())
    return dealt(staged, orders.count(), "game_id", "turn_num", "_unit").groupBy("game_id", "turn_num").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.count(F.when(F.col("_ok"), F.lit(1))).alias("succeeded"),
        F.countDistinct("_unit").alias("unit_count"),
    )


def target_spelling_variants(orders: DataFrame) -> DataFrame:
    """Stored target spellings that share a normalised form with another spelling.

    Empty targets are left out. Orders are counted per stored spelling first;
    a window over those few rows per normalised form then finds the shared forms.
    """
    spellings = (
        orders.where(F.col("target").isNotNull())
        .groupBy("target")
        .agg(F.count(F.lit(1)).alias("order_rows"))
        .withColumn("normalized", normalized(F.col("target")))
        .where(F.col("normalized") != "")
    )
    same_form = Window.partitionBy("normalized")
    return (
        spellings.withColumn("_spellings", F.count(F.lit(1)).over(same_form))
        .where(F.col("_spellings") >= 2)
        .select("normalized", "target", "order_rows")
    )


def order_outcomes_by_type(orders: DataFrame) -> DataFrame:
    """Per order type (quotes and spaces stripped, upper case): orders, successes,
    failures, distinct failure reasons and the most frequent one (ties: least text).

    Orders are first counted per (type, reason), so the second grouping sees one
    row per distinct reason of a type.
    """
    staged = orders.select(
        F.upper(unquoted_pair(F.col("unit_order"))).alias("order_type"),
        (unquoted_pair(F.col("success")) == "1").alias("_ok"),
        F.when(unquoted_pair(F.col("success")) != "1", unquoted_pair(F.col("reason"))).alias("_reason"),
    )
    per_reason = staged.groupBy("order_type", "_reason").agg(
        F.count(F.lit(1)).alias("_n"), F.count(F.when(F.col("_ok"), F.lit(1))).alias("_ok_n")
    )
    failed_reason = F.when(F.col("_reason").isNotNull() & (F.col("_reason") != ""), F.col("_reason"))
    return per_reason.groupBy("order_type").agg(
        F.sum("_n").cast("bigint").alias("order_count"),
        F.sum("_ok_n").cast("bigint").alias("succeeded"),
        (F.sum("_n") - F.sum("_ok_n")).cast("bigint").alias("failed"),
        F.count(failed_reason).alias("failure_reasons"),
        F.min(F.when(failed_reason.isNotNull(), F.struct((-F.col("_n")).alias("n"), failed_reason.alias("r"))))
        ["r"].alias("top_failure_reason"),
    )


def orders_into_target_by_turn(orders: DataFrame, target: str = DEFAULT_TARGET) -> DataFrame:
    """Orders into a province (spellings normalised) per turn, with how many succeeded.

    Rows whose turn is not a decimal integer after stripping quotes and spaces
    are left out. Ordered by turn.
    """
    turn = unquoted_pair(F.col("turn_num"))
    wanted = normalized_literal(target)
    return (
        orders.where(normalized(F.col("target")) == F.lit(wanted))
        .select(
            F.when(is_decimal(turn), turn.try_cast("int")).alias("turn_num"),
            (unquoted_pair(F.col("success")) == "1").alias("_ok"),
        )
        .where(F.col("turn_num").isNotNull())
        .groupBy("turn_num")
        .agg(F.count(F.lit(1)).alias("order_count"), F.count(F.when(F.col("_ok"), F.lit(1))).alias("succeeded"))
        .orderBy("turn_num")
    )


def unit_order_sequences(orders: DataFrame) -> DataFrame:
    """Per game and unit, the orders it received, numbered turn by turn, to follow its path.

    Values lose one surrounding pair of quotes and their surrounding spaces;
    rows whose game id or turn is not a decimal integer are left out; repeated rows
    stay repeated. ``step`` counts from 1 by turn, then order, location, target and
    success (nulls first).
    """
    game = unquoted_pair(F.col("game_id"))
    turn = unquoted_pair(F.col("turn_num"))
    columns = ["turn_num", "unit_order", "location", "target", "succeeded"]
    steps = orders.select(
        F.when(is_decimal(game), game.try_cast("bigint")).alias("game_id"),
        unquoted_pair(F.col("unit_id")).alias("unit_id"),
        F.when(is_decimal(turn), turn.try_cast("int")).alias("turn_num"),
        *[unquoted_pair(F.col(c)).alias(c) for c in columns[1:4]],
        (unquoted_pair(F.col("success")) == "1").alias("succeeded"),
    ).where(F.col("game_id").isNotNull() & F.col("turn_num").isNotNull())
    # Orders are numbered inside one turn; a small table carries the number of orders in earlier turns.
    earlier = Window.partitionBy("game_id", "unit_id").orderBy("turn_num").rowsBetween(Window.unboundedPreceding, -1)
    turns = steps.groupBy("game_id", "unit_id", "turn_num").agg(F.count("*").alias("_orders")).select(
        F.col("game_id").alias("_game"), F.col("unit_id").alias("_unit"), F.col("turn_num").alias("_turn"),
        F.coalesce(F.sum("_orders").over(earlier), F.lit(0)).alias("_before"))
    in_turn = Window.partitionBy("game_id", "unit_id", "turn_num").orderBy(*columns[1:])
    return steps.withColumn("_step", F.row_number().over(in_turn)).join(
        turns, (F.col("game_id") == F.col("_game")) & F.col("unit_id").eqNullSafe(F.col("_unit")) & (F.col("turn_num") == F.col("_turn"))
    ).select("game_id", "unit_id", (F.col("_before") + F.col("_step")).cast("int").alias("step"), *columns)


def contested_provinces(orders: DataFrame) -> DataFrame:
    """Per game and turn, provinces that orders of two or more units target.

    Values lose one surrounding pair of quotes and their surrounding spaces;
    targets compare case-insensitively; empty targets and rows whose game id or
    turn is not a decimal integer are left out. Per province: the distinct
    units, all orders and the successful ones.
    """
    game = unquoted_pair(F.col("game_id"))
    turn = unquoted_pair(F.col("turn_num"))
    staged = orders.select(
        F.when(is_decimal(game), game.try_cast("bigint")).alias("game_id"),
        F.when(is_decimal(turn), turn.try_cast("int")).alias("turn_num"),
        F.lower(unquoted_pair(F.col("target"))).alias("target"),
        unquoted_pair(F.col("unit_id")).alias("_unit"),
        (unquoted_pair(F.col("success")) == "1").alias("_ok"),
    ).where(
        F.col("game_id").isNotNull() & F.col("turn_num").isNotNull()
        & F.col("target").isNotNull() & (F.col("target") != "")
    )
    return (
        dealt(staged, orders.count(), "game_id", "turn_num", "target", "_unit").groupBy("game_id", "turn_num", "target")
        .agg(
            F.countDistinct("_unit").alias("units"),
            F.count(F.lit(1)).alias("order_count"),
            F.count(F.when(F.col("_ok"), F.lit(1))).alias("succeeded"),
        )
        .where(F.col("units") >= 2)
    )


def bounce_rate_by_province(orders: DataFrame) -> DataFrame:
    """Per target province (quotes and spaces stripped, case ignored), the orders
    into it, those that failed as bounced, and the bounced share; hardest first.

    An order is bounced when it did not succeed and its reason, without quotes
    and spaces, is ``Bounced`` in any case. Empty targets are left out.
    """
    ok = unquoted_pair(F.col("success")) == "1"
    bounced = ~F.coalesce(ok, F.lit(False)) & (F.lower(unquoted_pair(F.col("reason"))) == "bounced")
    staged = orders.select(
        F.lower(unquoted_pair(F.col("target"))).alias("target"),
        F.coalesce(bounced, F.lit(False)).alias("_bounced"),
    ).where(F.col("target").isNotNull() & (F.col("target") != ""))
    return (
        staged.groupBy("target")
        .agg(F.count(F.lit(1)).alias("order_count"), F.count(F.when(F.col("_bounced"), F.lit(1))).alias("bounced"))
        .withColumn("bounce_rate", F.col("bounced") / F.col("order_count"))
        .orderBy(F.desc("bounce_rate"), F.desc("order_count"), F.asc("target"))
    )


def support_effectiveness(orders: DataFrame) -> DataFrame:
    """Per province, how often supported and unsupported moves into it succeed when they meet.

    Values compare without quotes, outer spaces and case. A move is supported if a
    support order of the same game and turn names its location and its target,
    whatever became of that order. A contest is a game and turn in which the province
    is entered by supported and unsupported moves; only moves in contests are counted.
    Rows whose game id or turn is not a decimal integer are left out.
    """
    game, turn = normalized(F.col("game_id")), normalized(F.col("turn_num"))
    rows = orders.select(
        decimal_value(game).alias("game_id"), decimal_value(turn).alias("turn_num"),
        *[normalized(F.col(c)).alias(c) for c in ("unit_order", "location", "target", "target_dest")],
        F.coalesce(normalized(F.col("success")) == "1", F.lit(False)).alias("_ok"),
    ).where(F.col("game_id").isNotNull() & F.col("turn_num").isNotNull() & (F.col("target") != ""))
    way = ["game_id", "turn_num", "location", "target"]
    # Moves are counted before they meet the supports, so popular provinces stay small.
    moves = rows.where(F.col("unit_order") == "move").groupBy(*way).agg(
        F.count(F.lit(1)).alias("_moves"), F.count_if("_ok").alias("_succeeded"))
    supports = rows.where((F.col("unit_order") == "support") & (F.col("target_dest") != "")).select(
        "game_id", "turn_num", F.col("target").alias("location"), F.col("target_dest").alias("target"),
    ).distinct().withColumn("_supported", F.lit(True))
    supported = F.coalesce("_supported", F.lit(False))
    sums = {
        "supported_moves": F.when(supported, F.col("_moves")), "unsupported_moves": F.when(~supported, F.col("_moves")),
        "_supported_ok": F.when(supported, F.col("_succeeded")), "_unsupported_ok": F.when(~supported, F.col("_succeeded")),
    }
    met = F.col("supported_moves").isNotNull() & F.col("unsupported_moves").isNotNull()
    turns = moves.join(supports, way, "left").groupBy("game_id", "turn_num", "target").agg(
        *[F.sum(value).alias(name) for name, value in sums.items()])
    totals = turns.groupBy(F.col("target").alias("province")).agg(
        F.count_if(met).alias("contests"),
        *[F.coalesce(F.sum(F.when(met, F.col(name))), F.lit(0)).alias(name) for name in sums])
    return totals.select(
        "province", "contests", "supported_moves", "unsupported_moves",
        F.try_divide("_supported_ok", "supported_moves").alias("supported_rate"),
        F.try_divide("_unsupported_ok", "unsupported_moves").alias("unsupported_rate"))
