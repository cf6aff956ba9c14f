"""Run one batch job from the command line.

    python -m sluice lookup.lookup_enrich_batch /data/tables --out /data/out/enriched
    python -m sluice text.top_words /data/tables --show 20

The job is named ``<module>.<function>`` of ``sluice.plans``; its result is shown or written
as Parquet to ``--out``.
"""

from __future__ import annotations

import argparse
import importlib

from sluice.session import local_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m sluice", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="<module>.<function> of sluice.plans, e.g. lookup.lookup_enrich_batch")
    parser.add_argument("base_dir", help="folder holding one <table>.parquet dataset per input table")
    parser.add_argument("--out", help="write the result as Parquet to this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    parser.add_argument("--master", default=None, help="Spark master for a local run, e.g. local[8]")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    job = getattr(importlib.import_module(f"sluice.plans.{module_name}"), function_name)
    if args.master:
        spark = local_session(cores=args.master.removeprefix("local[").removesuffix("]"))
    else:
        from pyspark.sql import SparkSession

        spark = SparkSession.builder.getOrCreate()
    result = job(spark, args.base_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
