"""Run one job from the command line and write its result.

    spark-submit viewyield/cli.py revenue.revenue_per_view_by_buckets /data/marketplace /out/run
    python -m viewyield audits.daily_traffic_summary /data/marketplace /out/traffic --format csv

A job is named by its module below ``viewyield.plans`` (or
``viewyield.streaming``) and its function, which takes ``(spark, data_dir)``.
The result is written to the output folder, replacing an earlier result.
"""

from __future__ import annotations

import argparse
import importlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from viewyield.sources.csv_io import write_csv

PACKAGES = ("viewyield.plans", "viewyield.streaming")


def resolve(job: str) -> Callable[[SparkSession, str], DataFrame]:
    """The job function named ``module.function`` in one of the job packages."""
    module_name, _, func_name = job.rpartition(".")
    if not module_name or not func_name:
        raise ValueError(f"job must be named module.function, got {job!r}")
    for package in PACKAGES:
        name = f"{package}.{module_name}"
        try:
            module = importlib.import_module(name)
        except ModuleNotFoundError as err:
            if err.name != name:
                raise
            continue
        func = getattr(module, func_name, None)
        # Only functions defined in the job module itself, not helpers it imports.
        if callable(func) and not func_name.startswith("_") and getattr(func, "__module__", None) == name:
            return func
    raise ValueError(f"no job {job!r} in {', '.join(PACKAGES)}")


def run(spark: SparkSession, job: str, data_dir: str, out_dir: str, fmt: str = "parquet") -> DataFrame:
    """Run ``job`` over ``data_dir`` and write its result to ``out_dir`` (parquet or csv)."""
    result = resolve(job)(spark, data_dir)
    if fmt == "csv":
        write_csv(result, out_dir)
    elif fmt == "parquet":
        result.write.mode("overwrite").parquet(out_dir)
    else:
        raise ValueError(f"unknown format {fmt!r}")
    return result


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="viewyield", description="Run one viewyield job.")
    parser.add_argument("job", help="module.function below viewyield.plans or viewyield.streaming")
    parser.add_argument("data_dir", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("out_dir", help="folder the result is written to (replaced)")
    parser.add_argument("--format", default="parquet", choices=("parquet", "csv"))
    parser.add_argument("--input-bytes", type=int, default=None,
                        help="size of the logs read, to size partitions (see session.scale_conf)")
    parser.add_argument("--cores", type=int, default=None, help="executor cores of the cluster")
    args = parser.parse_args(argv)

    from viewyield.session import build_session

    spark = build_session(input_bytes=args.input_bytes, cores=args.cores)
    run(spark, args.job, args.data_dir, args.out_dir, args.format)


if __name__ == "__main__":
    main()
