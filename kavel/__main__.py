"""Run one job from the command line and keep its result as a Parquet table.

    spark-submit --py-files kavel.zip kavel/__main__.py JOB TABLES OUT [--out-dir DIR] [--param k=v ...]
    python -m kavel price_trend /data/tables /data/reports/price_trend --param city=Alle

``JOB`` names a public function of ``kavel.plans.batch`` or
``kavel.plans.streams``; ``TABLES`` is the folder of input tables; the
returned DataFrame is written to ``OUT`` (overwritten).  ``--out-dir`` is the
folder for a job's side outputs and checkpoints.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from kavel.plans import batch, streams
from kavel.session import configure


def find_job(name: str):
    for module in (batch, streams):
        fn = getattr(module, name, None)
        if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown job: {name}")


def parse_params(pairs):
    params = {}
    for pair in pairs or []:
        key, _, value = pair.partition("=")
        params[key] = int(value) if value.lstrip("-").isdigit() else value
    return params


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="kavel", description=__doc__.split("\n")[0])
    parser.add_argument("job")
    parser.add_argument("tables")
    parser.add_argument("out")
    parser.add_argument("--out-dir", default=None)
    parser.add_argument("--param", action="append", help="job parameter as key=value")
    args = parser.parse_args(argv)
    job = find_job(args.job)
    params = parse_params(args.param)
    if args.out_dir and "out_dir" in inspect.signature(job).parameters:
        params["out_dir"] = args.out_dir
    spark = configure(SparkSession.builder.appName(f"kavel-{args.job}").getOrCreate())
    job(spark, args.tables, **params).write.mode("overwrite").parquet(args.out)


if __name__ == "__main__":
    main(sys.argv[1:])
