"""Command line: run one analysis over a warehouse folder and write the result as Parquet.

    spark-submit --py-files talentflow.zip talentflow/plans/cli.py top_performers /warehouse/hr /out/tp
    python -m talentflow.plans.cli retention_metrics /warehouse/hr /out/retention --as-of 2026-12-31

Any function of :mod:`talentflow.plans.analyses` or :mod:`talentflow.plans.steps`
can be named.  The output folder must not exist yet unless ``--overwrite``
is given.  The session comes from ``spark-submit`` (or a local default when
run with plain Python).
"""

from __future__ import annotations

import argparse
import inspect

from talentflow.plans import analyses, steps


def _runner(name: str):
    for module in (analyses, steps):
        fn = getattr(module, name, None)
        if callable(fn) and not name.startswith("_"):
            return fn
    raise SystemExit(f"unknown analysis {name!r}")


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("analysis")
    parser.add_argument("warehouse", help="folder with one Parquet dataset per table")
    parser.add_argument("output", help="Parquet folder to write")
    parser.add_argument("--as-of", default=None, help="reporting date, yyyy-MM-dd (default: today)")
    parser.add_argument("--overwrite", action="store_true")
    parser.add_argument("--skew-safe", action="store_true",
                        help="use keyed scans instead of per-employee windows where offered")
    args = parser.parse_args(argv)

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"talentflow-{args.analysis}").getOrCreate()
    fn = _runner(args.analysis)
    kwargs = {}
    params = inspect.signature(fn).parameters
    if args.as_of and "as_of" in params:
        kwargs["as_of"] = args.as_of
    if args.skew_safe and "skew_safe" in params:
        kwargs["skew_safe"] = True
    result = fn(spark, args.warehouse, **kwargs)
    result.write.mode("overwrite" if args.overwrite else "errorifexists").parquet(args.output)


if __name__ == "__main__":
    main()
