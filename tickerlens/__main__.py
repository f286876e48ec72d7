"""Run one job from the command line and store its result.

    python -m tickerlens JOB TABLES_DIR --out PATH [--as-of YYYY-MM-DD] [--format parquet]

JOB is any job of ``tickerlens.plans`` (for example ``weekly_quote_report``, ``refresh_batch_views`` or
``ingest_posts``). The session is taken from the environment (``spark-submit`` settings or defaults);
jobs that write keep their files under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from tickerlens.plans import jobs, nightly, refresh, streams, tracking

_MODULES = (jobs, nightly, refresh, tracking, streams)


def available_jobs() -> dict:
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == module.__name__ and not name.startswith("_") and params[:2] == ["spark", "tables_dir"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tickerlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(available_jobs()))
    parser.add_argument("tables_dir")
    parser.add_argument("--out", required=True, help="where to store the result (must not exist yet)")
    parser.add_argument("--as-of", dest="as_of", help="report day (jobs that take one)")
    parser.add_argument("--format", default="parquet")
    args = parser.parse_args(argv)
    fn = available_jobs()[args.job]
    kwargs = {"as_of": args.as_of} if args.as_of and "as_of" in inspect.signature(fn).parameters else {}
    session = spark or SparkSession.builder.appName(f"tickerlens-{args.job}").getOrCreate()
    fn(session, args.tables_dir, **kwargs).write.mode("errorifexists").format(args.format).save(args.out)


if __name__ == "__main__":
    main()
