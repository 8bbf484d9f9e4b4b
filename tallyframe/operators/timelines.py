"""Questions about the order in time of ratings: what came before, visits, changes of pace.

Time windows over a popular movie or a busy rater would put all its rows into one task.
Such timelines are therefore cut into UTC days: a window runs inside one day of one key,
and a small table carries over what the days before it add up to.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyframe.operators.dealing import dealt
from tallyframe.operators.ratings import utc_date

_DAY = 86400
# A movie or rater is busy, and cut into days, with more ratings than this or than one in ``_EVEN_PARTS`` of all.
_ROWS_TOGETHER = 100_000
_EVEN_PARTS = 1000
# Places for limits in series that are cut together: few enough for a processor's cache.
_PLACES_TOGETHER = 32_768


def ratings_as_of(ratings: DataFrame) -> DataFrame:
    """Each rating with the number and mean of its movie's and its rater's usable ratings before it.

    Usable ratings are 1 to 5. Only earlier seconds count, so rows of the same second
    do not see each other. Without earlier ratings, and for a null movie, the number is 0
    and the mean null.
    """
    rows, number = ratings.select("user_id", "movie_id", "rating", "rated_at"), ratings.count()
    rows = _with_earlier(rows, ratings, number, "movie_id", "_movie")
    rows = _with_earlier(rows, ratings, number, "user_id", "_rater")
    known = F.col("movie_id").isNotNull()
    return rows.select(
        "user_id", "movie_id", "rating", "rated_at",
        F.when(known, F.col("_movie_number")).otherwise(0).alias("movie_ratings_before"),
        F.when(known, F.try_divide("_movie_sum", "_movie_number")).alias("movie_mean_before"),
        F.col("_rater_number").alias("rater_ratings_before"), F.try_divide("_rater_sum", "_rater_number").alias("rater_mean_before"))


def _with_earlier(rows: DataFrame, ratings: DataFrame, number: int, key: str, name: str) -> DataFrame:
    """``rows``, the ``number`` rows of ``ratings``, with the number and sum of usable ratings of the same ``key`` before them."""
    usable = F.when(F.col("rating").between(1, 5), F.col("rating"))
    totals = {"number": F.count(usable), "sum": F.sum(usable)}
    day = F.floor(F.col("rated_at") / _DAY)
    # Small enough to broadcast for any log: a thousand keys, or one number for 100,000 ratings.
    many = min(_ROWS_TOGETHER, number // _EVEN_PARTS)
    busy = F.broadcast(ratings.groupBy(F.col(key).alias("_busy")).count().where(F.col("count") > many).select("_busy"))
    is_busy = F.col(key) == F.col("_busy")

    earlier = Window.partitionBy("_busy").orderBy("_busy_day").rowsBetween(Window.unboundedPreceding, -1)
    days = ratings.join(busy, is_busy).groupBy("_busy", day.alias("_busy_day")).agg(*[total.alias(c) for c, total in totals.items()])
    days = days.select("_busy", "_busy_day", *[F.sum(c).over(earlier).alias(f"_days_{c}") for c in totals])

    # Other timelines stay whole, so that they need no totals of days. Null keys are cut, but find no totals.
    cut = F.col("_busy").isNotNull() | F.col(key).isNull()
    rows = dealt(rows.join(busy, is_busy, "left").withColumn("_day", F.when(cut, day)).drop("_busy"), number, key, "_day")
    inside = Window.partitionBy(key, "_day").orderBy("rated_at").rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.select("*", *[total.over(inside).alias(f"_day_{c}") for c, total in totals.items()]).join(
        days, is_busy & (F.col("_day") == F.col("_busy_day")), "left")
    return rows.withColumns({f"{name}_{c}": F.coalesce(f"_day_{c}", F.lit(0)) + F.coalesce(f"_days_{c}", F.lit(0)) for c in totals}).drop(
        "_day", *days.columns, *[f"_day_{c}" for c in totals])


def rating_sessions(ratings: DataFrame, pause: int = 30 * 60) -> DataFrame:
    """The visits of each rater, split where more than ``pause`` seconds pass without a rating.

    Per visit its first and last second, its rows and its distinct known movies. A visit has no
    greatest length. Rows without a rater or a time belong to no visit.
    """
    rows = dealt(ratings.where("user_id is not null and rated_at is not null").select(
        "user_id", "movie_id", "rated_at", F.floor(F.col("rated_at") / _DAY).alias("_day")), ratings.count(), "user_id", "_day")
    day = Window.partitionBy("user_id", "_day").orderBy("rated_at")
    whole_day = day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = rows.withColumn("_opens", _opens("rated_at", "rated_at", day, pause)).select(
        "user_id", "_day", "movie_id", "rated_at", F.max("_opens").over(day).alias("_part"),
        F.max("_opens").over(whole_day).alias("_last_part"), F.max("rated_at").over(whole_day).alias("_last"))
    # A part is what one day has of a visit. Only the first and last of a day can go on in another day,
    # and only if they come within a pause of midnight.
    open_ended = (F.pmod("_part", F.lit(_DAY)) < pause) | (
        (F.col("_part") == F.col("_last_part")) & (F.pmod("_last", F.lit(_DAY)) >= _DAY - pause))

    movies = Window.partitionBy("user_id", "_day", "_part").orderBy("movie_id")
    within_a_day = rows.where(~open_ended).withColumn("_new", ~F.col("movie_id").eqNullSafe(F.lag("movie_id").over(movies))).groupBy(
        "user_id", "_day", F.col("_part").alias("started_at")).agg(
        F.max("rated_at").alias("ended_at"), F.count("*").alias("rating_count"), F.count_if("_new").alias("movie_count")).drop("_day")

    # Counting per movie first keeps the rows of a long visit out of one task. It also makes every use of
    # the dealt rows need the same columns; otherwise each would be a shuffle of its own.
    parts = rows.where(open_ended).groupBy("user_id", "_day", "_part", "movie_id").agg(
        F.max("rated_at").alias("ended_at"), F.count("*").alias("rating_count"))
    by_rater = Window.partitionBy("user_id").orderBy("_part")
    starts = parts.groupBy("user_id", "_day", "_part").agg(F.max("ended_at").alias("_part_end")).withColumn(
        "_opens", _opens("_part", "_part_end", by_rater, pause)).select("user_id", "_part", F.max("_opens").over(by_rater).alias("started_at"))
    totals = (F.max("ended_at").alias("ended_at"), F.sum("rating_count").alias("rating_count"))
    joined = parts.join(starts, ["user_id", "_part"]).groupBy("user_id", "started_at", "movie_id").agg(*totals)
    return within_a_day.union(joined.groupBy("user_id", "started_at").agg(*totals, F.count("movie_id").alias("movie_count")))


def _opens(begin: str, end: str, order: WindowSpec, pause: int) -> Column:
    """``begin`` where it comes more than ``pause`` seconds after the ``end`` of the row before it, otherwise null."""
    before = F.lag(end).over(order)
    return F.when(before.isNull() | (F.col(begin) - before > pause), F.col(begin))


def rating_bursts(ratings: DataFrame, penalty: float = 20.0) -> DataFrame:
    """Days on which a movie's ratings per day change, with the rates before and after.

    Each movie has a daily series from the first to the last day of the whole table. It is
    cut into stretches so that the sum over stretches of ``penalty - c * ln(c / d)`` (c
    ratings in d days) is smallest; that is the likeliest way to cut a Poisson series at a
    fixed price per stretch. Of equally good ways, the one with fewest stretches and then the
    earliest changes is taken. One row per stretch but the first. Ratings are counted per
    day before a movie's series meets in a task, so a task holds days, not ratings.
    """
    daily = ratings.where("movie_id is not null").groupBy("movie_id", utc_date().alias("day")).agg(F.count("*").alias("count"))
    first, last = ratings.agg(F.min(utc_date()), F.max(utc_date())).first()
    length = (last - first).days + 1 if first else 0
    first_day: Column = F.lit(first).cast("date")
    series = daily.select("movie_id", F.datediff("day", first_day).alias("day"), "count")
    # A fixed number of tasks: the series are small, but cutting them takes time.
    tasks = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    changes = series.repartition(tasks, "movie_id").sortWithinPartitions("movie_id", "day").mapInPandas(
        lambda batches: (_changes(rows, length, penalty) for rows in whole_series(batches)),
        "movie_id long, day int, rate_before double, rate_after double")
    return changes.select("movie_id", F.date_add(first_day, F.col("day")).alias("changed_on"), "rate_before", "rate_after")


def whole_series(batches: Iterator[pd.DataFrame], size: int = 250_000) -> Iterator[pd.DataFrame]:
    """Rows sorted by movie, in frames of about ``size`` rows that never end inside a movie."""
    kept: list[pd.DataFrame] = []
    for batch in batches:
        kept.append(batch)
        if sum(map(len, kept)) >= size:
            rows = pd.concat(kept)
            unfinished = rows["movie_id"] == rows["movie_id"].iloc[-1]
            yield rows[~unfinished]
            kept = [rows[unfinished]]
    if kept:
        yield pd.concat(kept)


def _changes(rows: pd.DataFrame, length: int, penalty: float) -> pd.DataFrame:
    movies, series = np.unique(rows["movie_id"].to_numpy(), return_inverse=True)
    changes = [pd.DataFrame({"movie_id": movies[:0], "day": 0, "rate_before": 0.0, "rate_after": 0.0})]
    for number, limits, totals in cut_series(series, rows["day"].to_numpy(), rows["count"].to_numpy(), len(movies), length, penalty):
        if len(limits) > 2:
            rates = np.diff(totals) / np.diff(limits)
            changes.append(pd.DataFrame({
                "movie_id": movies[number], "day": limits[1:-1], "rate_before": rates[:-1], "rate_after": rates[1:]}))
    return pd.concat(changes)


def best_stretches(counts: np.ndarray, penalty: float) -> np.ndarray:
    """Limits of the cheapest stretches of one series, from 0 to its number of days."""
    days = np.flatnonzero(counts)
    ((_, limits, _),) = cut_series(np.zeros_like(days), days, counts[days], 1, len(counts), penalty)
    return limits


def cut_series(series: np.ndarray, days: np.ndarray, counts: np.ndarray, number: int, length: int,
               penalty: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The cheapest stretches of ``number`` series of ``length`` days each, in any order.

    ``series``, ``days`` and ``counts`` list the days with ratings, sorted by series and day.
    Per series: its number, the limits of its stretches from 0 to ``length``, and running totals of
    the ratings at these limits. Only the edges of days with ratings can be limits, as moving a
    limit through empty days is best at either end. Series with about as many such places are cut
    together, so that each step works on whole arrays.
    """
    begin = np.arange(number) * (length + 1)
    busy = series * (length + 1) + days
    edges = np.unique(np.concatenate([begin, busy, busy + 1, begin + length]))
    places, totals = edges % (length + 1), np.append(0, np.cumsum(counts))[np.searchsorted(busy, edges)]
    starts = np.searchsorted(edges, begin)
    sizes = np.diff(np.append(starts, len(edges)))
    order = np.argsort(-sizes, kind="stable")
    while len(order):
        together = max(1, _PLACES_TOGETHER // sizes[order[0]])
        group, order = order[:together], order[together:]
        # Shorter series go on with empty days, which changes nothing before their end.
        step = np.arange(sizes[group[0]])[:, None]
        inside = np.minimum(step, sizes[group] - 1)
        previous = _cheapest(places[starts[group] + inside] + step - inside, totals[starts[group] + inside], penalty)
        for column, one in enumerate(group):
            limits = starts[one] + [*_limits(previous[:, column], sizes[one] - 1)]
            yield int(one), places[limits], totals[limits]


def _cheapest(places: np.ndarray, totals: np.ndarray, penalty: float) -> np.ndarray:
    """For each place, the place where the last stretch up to it begins. Each column is a series.

    Limits are placed one after the other, each with the best last stretch up to it. An
    earlier limit that cannot beat the best any more in any series is dropped: cutting a stretch
    never makes its likelihood worse.
    """
    places, totals = places.astype(float), totals.astype(float)
    columns = np.arange(places.shape[1])
    stretches, previous = np.zeros(places.shape, np.int32), np.zeros(places.shape, np.int32)
    # Place, total and cost at the limits that are still open.
    opened, open_limits = np.zeros((3, *places.shape)), np.zeros(1, np.int64)
    opened[:2, 0] = places[0], totals[0]
    for i in range(1, len(places)):
        place, total, cost = opened[:, :len(open_limits)]
        c = totals[i] - total
        upto = cost - c * np.log(np.maximum(c, 1.0) / (places[i] - place))
        # Sums that differ by rounding only are equal.
        lowest = upto.min(axis=0)
        slack = 1e-9 * (1 + abs(lowest))
        row, column = np.divmod(np.flatnonzero(upto <= lowest + slack), len(columns))
        chosen = np.zeros(len(columns), np.int64)
        chosen[column] = open_limits[row]
        for tied in np.flatnonzero(np.bincount(column) > 1) if len(row) > len(columns) else ():
            chosen[tied] = min(open_limits[row[column == tied]], key=lambda limit: (
                stretches[limit, tied], *_limits(previous[:, tied], limit)))
        stretches[i], previous[i] = stretches[chosen, columns] + 1, chosen
        if i % 8 == 0:
            useful = (upto <= lowest + penalty + slack).any(axis=1)
            open_limits = open_limits[useful]
            opened[:, :len(open_limits)] = opened[:, :len(useful)][:, useful]
        opened[:, len(open_limits)] = places[i], totals[i], lowest + penalty
        open_limits = np.append(open_limits, i)
    return previous


def _limits(previous: np.ndarray, last: int) -> Iterator[int]:
    limits = [int(last)]
    while limits[-1]:
        limits.append(int(previous[limits[-1]]))
    return reversed(limits)
