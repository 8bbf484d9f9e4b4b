"""Command line: run one job over a data folder.

    python -m tallyframe movie_counts_by_id_report --data <tables folder> --out <output folder>

On a cluster, ship the package and submit this file:

    spark-submit --py-files tallyframe.zip --conf spark.checkpoint.dir=<shared folder> \\
        tallyframe/__main__.py movie_counts_by_id_report --data <tables folder> --out <output folder>

Jobs that write their own files (reports, CSV exports, loads with quarantine)
write them to ``--out``; for the others the result is saved there as Parquet.
``--show N`` prints the first N result rows instead of saving; ``--explain``
prints the physical plan (pushed filters, read columns, joins) first.
"""

from __future__ import annotations

import argparse
import inspect

from tallyframe.plans import genres, lines, orders, ratings, tables
from tallyframe.session import build_session
from tallyframe.streaming import jobs as streams

MODULES = [ratings, genres, orders, lines, tables, streams]


def available_jobs() -> dict:
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="tallyframe", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("--data", required=True, help="folder holding <table>.parquet files")
    parser.add_argument("--out", help="output folder")
    parser.add_argument("--show", type=int, help="print this many result rows instead of saving")
    parser.add_argument("--master", help="Spark master, for local runs")
    parser.add_argument("--explain", action="store_true", help="print the physical plan of the result first")
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    job = jobs[args.job]
    writes_files = "out_dir" in inspect.signature(job).parameters
    result = job(spark, args.data, out_dir=args.out) if writes_files and args.out else job(spark, args.data)
    if args.explain:
        result.explain(mode="formatted")
    if args.show:
        result.show(args.show, truncate=False)
    elif not writes_files:
        if not args.out:
            parser.error("--out or --show is needed for this job")
        result.write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main()
