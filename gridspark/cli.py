"""Command line: list the jobs, run one into a Parquet or CSV folder, or run the forecast.

    python -m gridspark list
    python -m gridspark run halfhour_dispatch_mw --data /data/grid --out /out/dispatch
    python -m gridspark forecast --data /data/grid --out /runs/forecast-2024-06

``--master`` is only needed outside ``spark-submit``; a cluster session keeps its own
settings.
"""

from __future__ import annotations

import argparse
import inspect

from gridspark.plans import base_tables, contracts, forecast_job, forecasting, frequency, market, model_table

_MODULES = (frequency, market, contracts, base_tables, model_table, forecasting)
_NOT_JOBS = {"run_validate_frequency", "run_frequency_features", "run_unit_tenders", "run_forecast",
             "write_training_table", "model_rows", "holiday_dates", "base_rows", "pruned_base",
             "auction_rows", "load_valid", "load_ledger", "frequency_model_features",
             "complete_training_rows", "read_validated", "read_rejects", "read_generation_table",
             "upsert_generation"}


def jobs() -> dict:
    """Every public ``(spark, data_dir) -> DataFrame`` job of the plan modules."""
    found = {}
    for mod in _MODULES:
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if name.startswith("_") or name in _NOT_JOBS or fn.__module__ != mod.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="gridspark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    fc = sub.add_parser("forecast", help="run or resume the whole forecasting job")
    for p in (run, fc):
        p.add_argument("--data", required=True, help="folder holding <table>.parquet inputs")
        p.add_argument("--out", required=True, help="output folder")
        p.add_argument("--master", default=None, help="Spark master when not under spark-submit")
    run.add_argument("--format", choices=("parquet", "csv"), default="parquet")
    args = parser.parse_args(argv)

    if args.command == "list":
        for name, fn in jobs().items():
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:32s} {doc[0] if doc else ''}")
        return 0

    from pyspark.sql import SparkSession

    from gridspark.session import build_session

    spark = build_session(args.master) if args.master else SparkSession.builder.getOrCreate()
    if args.command == "forecast":
        print(forecast_job.run_forecast(spark, args.data, args.out))
        return 0
    table = jobs()[args.job](spark, args.data)
    writer = table.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)
    return 0
