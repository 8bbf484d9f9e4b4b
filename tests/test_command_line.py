"""The command line runs a job over a data folder and writes its output."""

from __future__ import annotations

import glob

from tallyframe.__main__ import main


def test_report_job_writes_to_out(spark, sf001, scratch_dir):
    main(["movie_counts_by_id_report", "--data", sf001, "--out", f"{scratch_dir}/report"])
    lines = []
    for part in sorted(glob.glob(f"{scratch_dir}/report/part-*")):
        lines.extend(open(part, encoding="utf-8").read().splitlines())
    assert lines[0].startswith('"MovieID:    1"\t"')


def test_table_job_saves_parquet(spark, sf001, scratch_dir):
    main(["genres_by_rating_count", "--data", sf001, "--out", f"{scratch_dir}/genres"])
    assert spark.read.parquet(f"{scratch_dir}/genres").count() > 0
