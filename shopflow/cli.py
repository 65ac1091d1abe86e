"""Run one job by name from the command line.

    python -m shopflow funnel_summary /path/to/exports --show 20
    python -m shopflow rfm_segments /path/to/exports --out /path/to/rfm.parquet
    python -m shopflow run_full_refresh /path/to/exports --set rate=18.75 --set lookback_days=180
    python -m shopflow answer_question /path/to/exports --set question="SELECT count(*) FROM fact_user_events"

Without ``--master`` the job runs on whatever master ``spark-submit`` or the
environment configures; ``--master local[8]`` starts a local session.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopflow.plans import clickstream, customers, orders, refresh, warehouse
from shopflow.streaming import jobs as streaming

_MODULES = (clickstream, customers, orders, refresh, warehouse, streaming)


def available_jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job function taking (spark, base_dir), by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] in (["spark", "base_dir"], ["spark", "csv_dir"]):
                found[name] = fn
    return found


def job_options(job: Callable, given: list[str]) -> dict[str, object]:
    """Values for a job's own parameters from ``name=value`` texts; whole numbers where the parameter is one."""
    known = inspect.signature(job, eval_str=True).parameters
    options = {}
    for text in given:
        name, _, value = text.partition("=")
        if name not in list(known)[2:]:
            raise ValueError(f"{job.__name__} has no parameter {name!r}; it takes {', '.join(list(known)[2:]) or 'none'}")
        options[name] = int(value) if known[name].annotation in (int, int | None) else value
    return options


def main(argv: list[str] | None = None) -> int:
    jobs = available_jobs()
    parser = argparse.ArgumentParser(prog="shopflow", description="Run one shopflow job over an exports folder.")
    parser.add_argument("job", choices=sorted(jobs))
    parser.add_argument("exports", help="folder holding the Parquet exports")
    parser.add_argument("--show", type=int, default=0, help="print this many result rows")
    parser.add_argument("--out", help="write the result as Parquet here (replacing it)")
    parser.add_argument("--set", action="append", default=[], metavar="NAME=VALUE", help="a parameter of the job")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    try:
        options = job_options(jobs[args.job], args.set)
    except ValueError as problem:
        parser.error(str(problem))

    if args.master:
        from shopflow.session import local_session

        spark = local_session(cores=args.master.removeprefix("local[").removesuffix("]"))
    else:
        spark = SparkSession.builder.appName(f"shopflow-{args.job}").getOrCreate()
    result = jobs[args.job](spark, args.exports, **options)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0
