"""Run one job of ``(spark, folder)`` from the command line.

    python -m sluice plans.warehouse.incremental_load /data/registry --output /data/out/new_rows
    spark-submit --master yarn sluice/__main__.py plans.checks.check_references /data/registry --show 20

The job is named by its path inside the package; its result is written as
Parquet to ``--output`` or shown. The session comes from ``sluice.session``
(cluster settings such as ``spark.checkpoint.dir`` come from spark-submit).
"""

from __future__ import annotations

import argparse
import importlib

from sluice.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sluice", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job path inside the package, e.g. plans.reports.load_metrics")
    parser.add_argument("folder", help="folder holding the <name>.parquet tables")
    parser.add_argument("--output", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)
    module_path, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"sluice.{module_path}"), function_name)
    spark = build_session(f"sluice {args.job}")
    result = job(spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
