"""Run a named batch job from the command line and store its result.

    python -m roadwatch --list
    python -m roadwatch count_by_type /path/to/tables --out /path/to/result [--format parquet|csv]
    python -m roadwatch search_documents /path/to/tables --param commune="san miguel" --param alertType=JAM
    spark-submit --py-files roadwatch.zip -m roadwatch store_to_results /data/tables --out /data/out

Without ``--out`` the first rows are printed instead.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from roadwatch.jobs import feed, flat, pipelines, search, seed, store

MODULES = [flat, store, search, feed, seed, pipelines]
# Functions that only load an input table.
LOADERS = {"alert_docs", "feed_bodies", "seed_lines", "flat_alerts"}


def job_table() -> dict:
    """Every public job: a function of (spark, tables_dir) defined in a jobs module."""
    jobs = {}
    for mod in MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") and name not in LOADERS \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"]:
                jobs[name] = fn
    return jobs


def main(argv: list[str] | None = None, spark=None) -> int:
    parser = argparse.ArgumentParser(prog="roadwatch", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("tables_dir", nargs="?", help="folder holding the input tables (<name>.parquet)")
    parser.add_argument("--out", help="where to store the result (replaced if it exists)")
    parser.add_argument("--format", default="parquet", choices=["parquet", "csv"])
    parser.add_argument("--param", action="append", default=[], metavar="NAME=VALUE",
                        help="a parameter of the job, such as root=<folder> or a search term; may be repeated")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    jobs = job_table()
    if args.list or not args.job:
        for name in sorted(jobs):
            doc = (inspect.getdoc(jobs[name]) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return 0
    if args.job not in jobs or not args.tables_dir:
        parser.error(f"unknown job {args.job!r} or missing tables folder; see --list")
    if any("=" not in p for p in args.param):
        parser.error("--param takes NAME=VALUE")
    params = dict(p.split("=", 1) for p in args.param)
    if params and len(inspect.signature(jobs[args.job]).parameters) == 2:
        parser.error(f"{args.job} takes no parameters")
    if spark is None:
        from roadwatch.session import build_session
        spark = build_session()
    result = jobs[args.job](spark, args.tables_dir, **params)
    if args.out:
        writer = result.write.mode("overwrite")
        (writer.option("header", "true").csv(args.out) if args.format == "csv" else writer.parquet(args.out))
    else:
        result.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
