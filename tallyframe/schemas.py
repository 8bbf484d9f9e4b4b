"""Names and layouts shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 genres of the catalog, in genre-id order 0 to 18. A genre's id is its
# zero-based position here and the position of its flag among the catalog's flags.
GENRE_NAMES = [
    "unknown", "action", "adventure", "animation", "children", "comedy", "crime",
    "documentary", "drama", "fantasy", "film_noir", "horror", "musical", "mystery",
    "romance", "scifi", "thriller", "war", "western",
]

# Flag column of each genre in the typed movies table, in genre-id order.
FLAG_COLUMNS = [f"g_{name}" for name in GENRE_NAMES]

# Output column names of the wide genre totals, in genre-id order. They follow the
# CSV export's header, which spells genre 4 "childrens" and genre 15 "sci_fi".
WIDE_COUNT_COLUMNS = [
    "unknown_count", "action_count", "adventure_count", "animation_count",
    "childrens_count", "comedy_count", "crime_count", "documentary_count",
    "drama_count", "fantasy_count", "film_noir_count", "horror_count",
    "musical_count", "mystery_count", "romance_count", "sci_fi_count",
    "thriller_count", "war_count", "western_count",
]

ACTION_GENRE_ID = 1

# The nine fields of a game-order CSV record, in file order.
ORDER_COLUMNS = [
    "game_id", "unit_id", "unit_order", "location", "target", "target_dest",
    "success", "reason", "turn_num",
]

# The default province of the order reports, as stored with its quotes kept.
DEFAULT_TARGET_QUOTED = '"Holland"'
DEFAULT_TARGET = "Holland"

RATINGS_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("rated_at", T.LongType()),
])

MOVIES_SCHEMA = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("title", T.StringType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("video_release_date", T.StringType()),
        T.StructField("url", T.StringType()),
    ]
    + [T.StructField(c, T.IntegerType()) for c in FLAG_COLUMNS]
)

GAME_ORDERS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ORDER_COLUMNS])

# Number of fields in a well-formed line of each raw file.
RATING_FIELDS = 4
CATALOG_FIELDS = 24
ORDER_FIELDS = len(ORDER_COLUMNS)
