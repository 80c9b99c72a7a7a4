"""The command line: refresh a warehouse, verify or publish it, or run a named job."""

from __future__ import annotations

import argparse
import inspect
import logging
import os
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.functions import LATEST_YEAR
from tallyhouse.jobs import discover_jobs
from tallyhouse.model.schema import CAMPAIGN, CUSTOMERS, TABLES, TRANSACTIONS
from tallyhouse.model.warehouse import DatabaseWarehouse, FolderWarehouse, Warehouse
from tallyhouse.plans.loads.publishing import publish_tables
from tallyhouse.plans.loads.refresh import ConstraintViolation, read_sources, refresh
from tallyhouse.plans.loads.schedule import RecordedRefresh
from tallyhouse.plans.loads.verification import compute_spot_checks
from tallyhouse.plans.loads.warehouse import build_integrity_report, build_load_report
from tallyhouse.plans.marts.masking import MIN_GROUP_SIZE, publish_masked
from tallyhouse.sources.database import Database
from tallyhouse.sources.plain import PlainTableStore
from tallyhouse.sources.store import TableStore

LOCATION_HELP = "a folder or a JDBC URL, with TALLYHOUSE_{0}_USER, _PASSWORD and _DRIVER in the environment"
MASK_SECRET_ENV_VAR = "TALLYHOUSE_MASK_SECRET"


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    return options.command(options)


def _run_refresh(options: argparse.Namespace) -> int:
    spark = _get_spark_session()
    sources = _load_sources(spark, options)
    warehouse = _open_warehouse(spark, options, create_missing=True)
    reject_store = TableStore(spark, options.rejects)
    try:
        loads = refresh(
            sources,
            warehouse,
            reject_store,
            strict=options.strict,
            load_time=options.load_time,
            latest_year=options.latest_year,
        )
    except ConstraintViolation:
        return 1
    build_load_report(loads, warehouse, reject_store).show(truncate=False)
    return 0


def _run_scheduled(options: argparse.Namespace) -> int:
    spark = _get_spark_session()
    settings = {"strict": options.strict, "latest_year": options.latest_year}
    runner = RecordedRefresh(spark, options.target)
    try:
        run_no = runner.run(
            lambda: _load_sources(spark, options),
            options.load_time or datetime.now(),
            **settings,
        )
    except ConstraintViolation:
        return 1
    runner.history().filter(f"run_no = {run_no}").show(truncate=False)
    return 0


def _run_verify(options: argparse.Namespace) -> int:
    warehouse = _open_warehouse(_get_spark_session(), options, create_missing=False)
    report_df = build_integrity_report(warehouse).cache()
    report_df.show(len(TABLES), truncate=False)
    table_dfs = [warehouse.read(table) for table in (CAMPAIGN, CUSTOMERS, TRANSACTIONS)]
    compute_spot_checks(*table_dfs, options.latest_year).show(
        vertical=True, truncate=False
    )
    return (
        0
        if report_df.filter("stored_rows <> distinct_keys OR orphan_rows > 0").isEmpty()
        else 1
    )


def _run_publish(options: argparse.Namespace) -> int:
    spark = _get_spark_session()
    warehouse = _open_warehouse(spark, options, create_missing=False)
    publish_tables(
        {table: warehouse.read(table) for table in TABLES},
        PlainTableStore(spark, options.to),
        options.database,
    )
    return 0


def _run_mask(options: argparse.Namespace) -> int:
    if not (secret := os.environ.get(MASK_SECRET_ENV_VAR)):
        raise SystemExit(
            f"set {MASK_SECRET_ENV_VAR} to the secret from which the pseudonyms are made"
        )
    spark = _get_spark_session()
    customers_df, transactions_df = map(
        _open_warehouse(spark, options, create_missing=False).read,
        (CUSTOMERS, TRANSACTIONS),
    )
    publish_masked(
        customers_df,
        transactions_df,
        PlainTableStore(spark, options.to),
        secret,
        options.min_group,
    )
    return 0


def _run_recover(options: argparse.Namespace) -> int:
    had_pending_swap = PlainTableStore(_get_spark_session(), options.published).recover(
        undo=options.undo
    )
    print(
        f"the open swap was {'undone' if options.undo else 'finished'}"
        if had_pending_swap
        else "no swap was open"
    )
    return 0


def _run_retired(options: argparse.Namespace) -> int:
    for folder in TableStore(_get_spark_session(), options.store).retired_folders(
        timedelta(hours=options.retention_hours)
    ):
        print(folder)
    return 0


def _run(options: argparse.Namespace) -> int:
    job = discover_jobs()[options.job]
    if options.target and "target" not in inspect.signature(job).parameters:
        raise SystemExit(
            f"{options.job} stores no tables; use --output to keep its result"
        )
    result_df = job(
        _get_spark_session(),
        options.data_dir,
        **({"target": options.target} if options.target else {}),
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show(truncate=40)
    return 0


def _run_list(options: argparse.Namespace) -> int:
    for name, job in sorted(discover_jobs().items()):
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")
    return 0


def _get_spark_session() -> SparkSession:
    return SparkSession.builder.appName("tallyhouse").getOrCreate()


def _resolve_database(location: str, role: str) -> Database | None:
    """Return a ``Database`` for a JDBC URL, or None for any other location.

    Credentials are read from environment variables to keep them out of process lists and shell history.
    """
    if not location.startswith("jdbc:"):
        return None
    properties = {
        name: os.environ.get(f"TALLYHOUSE_{role}_{name.upper()}")
        for name in ("user", "password", "driver")
    }
    return Database(
        location, {name: value for name, value in properties.items() if value}
    )


def _load_sources(
    spark: SparkSession, options: argparse.Namespace
) -> dict[str, DataFrame]:
    marketing_source = (
        _resolve_database(options.marketing, "MARKETING") or options.marketing
    )
    multi_line = str(options.multi_line).lower()
    return read_sources(
        spark,
        marketing_source,
        options.feed,
        schema=options.schema,
        multiLine=multi_line,
    )


def _open_warehouse(
    spark: SparkSession, options: argparse.Namespace, *, create_missing: bool
) -> Warehouse:
    if database := _resolve_database(options.warehouse, "WAREHOUSE"):
        return DatabaseWarehouse(
            spark, database, schema=options.schema, create_missing=create_missing
        )
    return FolderWarehouse(spark, options.warehouse)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    common_args = argparse.ArgumentParser(add_help=False)
    common_args.add_argument("--schema", help="the schema of the database tables")
    common_args.add_argument(
        "--latest-year",
        type=int,
        default=LATEST_YEAR,
        help="later years belong to the century before",
    )
    warehouse_args = argparse.ArgumentParser(add_help=False, parents=[common_args])
    warehouse_args.add_argument(
        "--warehouse", required=True, help=LOCATION_HELP.format("WAREHOUSE")
    )
    load_args = argparse.ArgumentParser(add_help=False)
    load_args.add_argument(
        "--marketing", required=True, help=LOCATION_HELP.format("MARKETING")
    )
    load_args.add_argument(
        "--feed", required=True, help="a CSV file or a folder of them"
    )
    load_args.add_argument(
        "--multi-line",
        action="store_true",
        help="quoted feed fields may hold line breaks",
    )
    load_args.add_argument(
        "--strict",
        action="store_true",
        help="publish nothing if any row breaks a constraint",
    )
    load_args.add_argument(
        "--load-time",
        type=datetime.fromisoformat,
        help="the audit time of new rows; now by default",
    )

    subparser = subparsers.add_parser(
        "refresh",
        parents=[warehouse_args, load_args],
        help="replace the five tables from the sources",
    )
    subparser.add_argument(
        "--rejects", required=True, help="the folder for rows that break constraints"
    )
    subparser.set_defaults(command=_run_refresh)

    subparser = subparsers.add_parser(
        "scheduled",
        parents=[common_args, load_args],
        help="refresh, and add the run to a history",
    )
    subparser.add_argument(
        "--target",
        required=True,
        help="the folder that holds warehouse, rejects and history",
    )
    subparser.set_defaults(command=_run_scheduled)

    subparser = subparsers.add_parser(
        "verify",
        parents=[warehouse_args],
        help="check a warehouse's counts, keys and ranges",
    )
    subparser.set_defaults(command=_run_verify)

    subparser = subparsers.add_parser(
        "publish",
        parents=[warehouse_args],
        help="copy the tables to plain Parquet folders",
    )
    subparser.add_argument(
        "--to", required=True, help="the folder that gets a subfolder per table"
    )
    subparser.add_argument(
        "--database",
        help="a database of Spark's catalog in which to register the tables",
    )
    subparser.set_defaults(command=_run_publish)

    subparser = subparsers.add_parser(
        "mask",
        parents=[warehouse_args],
        help=f"publish a masked copy, keyed by {MASK_SECRET_ENV_VAR}",
    )
    subparser.add_argument(
        "--to", required=True, help="the folder that gets the two masked tables"
    )
    subparser.add_argument(
        "--min-group",
        type=int,
        default=MIN_GROUP_SIZE,
        help="details that fewer people share are hidden",
    )
    subparser.set_defaults(command=_run_mask)

    subparser = subparsers.add_parser(
        "recover",
        help="finish a publication that was killed while it swapped its tables",
    )
    subparser.add_argument(
        "--published", required=True, help="the folder of the published tables"
    )
    subparser.add_argument(
        "--undo", action="store_true", help="put the earlier tables back instead"
    )
    subparser.set_defaults(command=_run_recover)

    subparser = subparsers.add_parser(
        "retired", help="list the folders of a store that no table needs any more"
    )
    subparser.add_argument(
        "--store",
        required=True,
        help="the folder of a warehouse, of rejected rows or of a stream",
    )
    subparser.add_argument(
        "--retention-hours",
        type=float,
        default=24,
        help="leave out what was needed this recently",
    )
    subparser.set_defaults(command=_run_retired)

    subparser = subparsers.add_parser("run", help="run a named job on a snapshot")
    subparser.add_argument("job", choices=sorted(discover_jobs()), metavar="job")
    subparser.add_argument("--data-dir", required=True, help="the snapshot's folder")
    subparser.add_argument(
        "--target", help="the folder for the tables that the job stores"
    )
    subparser.add_argument(
        "--output",
        help="a new folder for the result, as Parquet; it is shown otherwise",
    )
    subparser.set_defaults(command=_run)

    subparsers.add_parser("jobs", help="list the named jobs").set_defaults(
        command=_run_list
    )
    return parser
