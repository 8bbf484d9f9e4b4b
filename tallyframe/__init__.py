"""Ratings, catalog and game-order analytics as composable Spark DataFrame jobs.

Subpackages:

- ``sources``: read the raw rating/catalog lines and game-order CSV lines, and the
  typed Parquet tables, setting malformed input aside or failing on it.
- ``functions``: column expressions shared by the jobs (parsing, padding, JSON text,
  spelling normalisation, ordered row numbers).
- ``operators``: table-level transformations (counts, rankings, genre fan-out,
  wide genre sums, order counts, data-quality checks, sketches, a rating model).
- ``sinks``: text, tuple and CSV writers that keep row order across part files.
- ``plans``: end-to-end jobs that read a folder of tables and return or write results.
- ``streaming``: the same aggregates kept current over a stream of new rows.
"""

__version__ = "0.1.0"
