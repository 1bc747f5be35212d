"""Command line: run a whole job over a folder of input tables.

    python -m roadworthy batch  <folder> <out>   clean, load the seven tables, write the report
    python -m roadworthy load   <folder> <out>   clean and load the seven tables
    python -m roadworthy months <folder> <out>   load delivery month by delivery month
    python -m roadworthy report <folder> <out>   write every report table

Each prints the tables it wrote with their row counts. Rerunning over the same
input skips what is already complete.
"""

from __future__ import annotations

import argparse

from roadworthy.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="roadworthy", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=["batch", "load", "months", "report"])
    parser.add_argument("folder", help="folder holding <table>.parquet inputs")
    parser.add_argument("out", help="output folder, reachable by every executor")
    parser.add_argument("--master", default=None, help="Spark master; the cluster default when omitted")
    args = parser.parse_args(argv)

    if args.master:
        spark = build_session(args.master)
    else:
        from pyspark.sql import SparkSession

        # Under spark-submit the cluster's settings apply as they are.
        spark = SparkSession.builder.appName("roadworthy").getOrCreate()

    from roadworthy.plans import incremental, jobs, normalize

    run = {
        "batch": jobs.inspection_batch_run,
        "load": normalize.load_inspection_tables,
        "months": incremental.incremental_month_load,
        "report": jobs.inspection_report,
    }[args.job]
    run(spark, args.folder, args.out).show(100, truncate=False)


if __name__ == "__main__":
    main()
