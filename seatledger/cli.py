"""Command-line interface: ``python -m seatledger <command>``."""

import argparse
import logging
import os
import sys
from collections.abc import Iterator, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

from seatledger.cabins import STANDARD_LAYOUT, Cabin, Layout
from seatledger.plans import publishing
from seatledger.plans.build_database import (
    ReservationDatabase,
    build_reservation_database,
)
from seatledger.plans.end_to_end import FLIGHT_LOADS_SQL, run_pipeline
from seatledger.plans.extend_database import extend_database
from seatledger.plans.normalize_export import (
    normalize_export,
    store_as_text,
    store_typed,
)
from seatledger.plans.repair_database import repair_database
from seatledger.plans.report_suite import run_report_suite
from seatledger.plans.statements import StatementSession
from seatledger.queries import all_queries
from seatledger.relations import Relation
from seatledger.schemas import EXPORT_HEADER, OPERATIONAL_TABLES, WIDE_RELATION
from seatledger.session import create_session
from seatledger.sources.exports import scan_export, scan_inferred
from seatledger.sources.jdbc import Database
from seatledger.sources.namespace import Namespace
from seatledger.sources.spreadsheets import read_workbook_stream
from seatledger.sources.tables import StoredTable
from seatledger.streaming.intake import ingest_workbooks

# JDBC credentials are read from environment variables to keep them off the command line.
CREDENTIAL_ENV_VARS = {
    "user": "SEATLEDGER_DB_USER",
    "password": "SEATLEDGER_DB_PASSWORD",
}


def _parse_columns(text: str) -> tuple[str, ...]:
    names = tuple(name.strip() for name in text.split(","))
    if not all(names):
        raise argparse.ArgumentTypeError(
            f"expected column names between commas: {text!r}"
        )
    return names


def _parse_dependency(text: str) -> tuple[tuple[str, ...], tuple[str, ...]]:
    lhs, arrow, rhs = text.partition("->")
    if not arrow:
        raise argparse.ArgumentTypeError(
            f"expected a dependency such as 'a,b->c,d': {text!r}"
        )
    return _parse_columns(lhs), _parse_columns(rhs)


def _parse_layout(text: str) -> Layout:
    try:
        parts = (cabin.split(":") for cabin in text.split(","))
        return Layout(
            tuple(Cabin(name, prefix, int(seats)) for name, prefix, seats in parts)
        )
    except ValueError as error:
        raise argparse.ArgumentTypeError(
            f"expected NAME:PREFIX:SEATS,...: {error}"
        ) from error


def _load_stored_tables(spark: SparkSession, args: argparse.Namespace) -> Namespace:
    tables = Namespace(spark, args.namespace, f"{args.database}/tables")
    if not tables.table_names():
        raise FileNotFoundError(f"no finished tables under {args.database}")
    return tables


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    database = build_reservation_database(
        spark, args.workbooks, args.airports, args.output, args.namespace, args.cabins
    )
    for name, df in database.tables.read_all().items():
        print(f"{name}: {df.count()} rows")
    print("quarantined:")
    database.quarantine.counts.read().orderBy("reason").show(truncate=False)
    print(f"export: {database.export.folder()}")


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    namespace = ReservationDatabase(spark, args.database).tables
    tables = namespace.read_all()
    passengers_df = (
        namespace.read_days("passenger", args.start, args.end)
        if "passenger" in tables
        else None
    )
    reports = run_report_suite(
        tables,
        args.output,
        args.source,
        args.dest,
        args.start,
        args.end,
        args.cabins,
        passengers_df,
    )
    for name, report in reports.items():
        print(f"{name}: {report.folder()}")
        df = report.read()
        df.orderBy(df.columns).show(args.rows, truncate=False)


def _normalize(spark: SparkSession, args: argparse.Namespace) -> None:
    if not args.key and (args.dependency or args.infer):
        raise ValueError("--dependency and --infer need a --key")
    database = normalize_export(
        spark,
        args.files,
        args.output,
        Relation.declare(args.key, args.dependency) if args.key else WIDE_RELATION,
        namespace=args.namespace,
        scan=scan_inferred if args.infer else scan_export,
        store=store_as_text if args.as_text else store_typed,
    )
    for name, audit in database.audits.items():
        print(f"{name}:")
        audit.read().show(args.rows, truncate=False)
    for name, df in database.tables.read_all().items():
        print(f"{name} ({', '.join(df.columns)}): {df.count()} rows")


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = run_pipeline(
        spark,
        args.workbooks,
        args.airports,
        args.output,
        args.select,
        resume=args.resume,
    )
    result_df.show(args.rows, truncate=False)


def _read_stdin_statements() -> Iterator[str]:
    for line in sys.stdin:
        if line.strip().lower() == "q":
            return
        yield line


def _sql(spark: SparkSession, args: argparse.Namespace) -> None:
    failure_count = 0
    session = StatementSession(_load_stored_tables(spark, args), args.titles)
    for result in session.run(args.statements or _read_stdin_statements()):
        error = result.error
        if result.rows is not None:
            try:
                result.rows.show(args.rows, truncate=False)
            except (PySparkException, Py4JJavaError) as exc:
                error = str(exc)
        elif result.accepted:
            print(f"{result.affected} row(s) affected")
        if error:
            failure_count += 1
            print(f"error: {error}", file=sys.stderr)
    if failure_count:
        raise ValueError(f"{failure_count} statement(s) failed")


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    credentials = {
        name: os.environ[key]
        for name, key in CREDENTIAL_ENV_VARS.items()
        if key in os.environ
    }
    database = Database(args.url, credentials, args.connections)
    tables = _load_stored_tables(spark, args)
    table_specs = {
        name: (
            publishing.operational_form(name, df)
            if args.declared and name in OPERATIONAL_TABLES
            else publishing.Form(df, tables.definition(name))
        )
        for name, df in tables.read_all().items()
    }
    rejected_path = f"{args.database}/unpublished"
    summary_df = publishing.publish_layers(
        spark, database, {args.schema: table_specs}, rejected_path
    )
    for name, row_count in sorted(
        summary_df.select("table_name", "n_rows").distinct().collect()
    ):
        print(f"{name}: {row_count} rows arrived intact")


def _extend(spark: SparkSession, args: argparse.Namespace) -> None:
    database = extend_database(spark, args.workbooks, args.database, args.cabins)
    for name, df in database.tables.read_all().items():
        print(f"{name}: {df.count()} rows")


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    repaired = repair_database(spark, args.database, args.output, args.cabins)
    repaired.outcomes.read().groupBy("outcome").count().orderBy("outcome").show()


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    job = ingest_workbooks(read_workbook_stream(spark, args.workbooks), args.output)
    job.catch_up()
    if args.every:
        job.start(args.every).awaitTermination()
    print(f"bookings: {job.table.read().count()} rows")


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = all_queries()[args.name](spark, args.dataset)
    if args.output:
        print(f"{args.name}: {StoredTable(spark, args.output).replace(result_df)}")
    else:
        result_df.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="seatledger", description="Airline booking data on Spark"
    )
    parser.add_argument(
        "--master", help="Spark master; by default the session's own setting"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, description: str, **positionals: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        for arg_name, help_text in positionals.items():
            subparser.add_argument(arg_name, help=help_text)
        return subparser

    input_args = {
        "workbooks": "a workbook or a folder of them",
        "airports": "the airport list",
    }
    output_arg = {"output": "the folder to write to"}
    database_arg = {"database": "the output folder of build or normalize"}
    cabin_options = {
        "type": _parse_layout,
        "default": STANDARD_LAYOUT,
        "metavar": "NAME:PREFIX:SEATS,...",
    }

    build = add_command(
        "build", _build, "seat the bookings of workbooks", **input_args, **output_arg
    )
    build.add_argument("--namespace", default="operational")
    build.add_argument("--cabins", **cabin_options)

    report = add_command(
        "report", _report, "publish the standard reports", **database_arg, **output_arg
    )
    for option in ("--source", "--dest", "--start", "--end"):
        report.add_argument(option, required=True)
    report.add_argument("--cabins", **cabin_options)

    normalize = add_command(
        "normalize",
        _normalize,
        "audit and split a wide table",
        files="CSV files",
        **output_arg,
    )
    normalize.add_argument("--key", type=_parse_columns, metavar="A,B")
    normalize.add_argument(
        "--dependency",
        type=_parse_dependency,
        action="append",
        default=[],
        metavar="A,B->C,D",
    )
    normalize.add_argument(
        "--infer", action="store_true", help="read any CSV by its own header"
    )
    normalize.add_argument(
        "--as-text", action="store_true", help="store every column as text"
    )
    normalize.add_argument("--namespace", default="normalized")

    run = add_command(
        "run", _run, "build, normalize and query", **input_args, **output_arg
    )
    run.add_argument(
        "--select", default=FLIGHT_LOADS_SQL, help="the query on the normalized tables"
    )
    run.add_argument(
        "--resume", action="store_true", help="start from a finished export"
    )

    sql = add_command(
        "sql", _sql, "run SELECT, INSERT and DELETE statements", **database_arg
    )
    sql.add_argument(
        "statements", nargs="*", help="by default one per line of input, until q"
    )
    sql.add_argument(
        "--export-names",
        action="store_const",
        const=EXPORT_HEADER,
        dest="titles",
        help="spell columns as the export does, such as PassengerID and travelDate",
    )
    sql.add_argument(
        "--namespace", help="the catalog name under which to list changed tables"
    )

    publish = add_command(
        "publish",
        _publish,
        "load the tables over JDBC",
        **database_arg,
        url="a JDBC URL",
    )
    publish.add_argument("--connections", type=int, default=8)
    publish.add_argument(
        "--schema", default="", help="the database schema to create the tables in"
    )
    publish.add_argument(
        "--declared",
        action="store_true",
        help="give operational tables their declared text lengths, and set longer rows aside",
    )
    publish.set_defaults(namespace=None)

    workbooks_arg = {"workbooks": input_args["workbooks"]}
    extend = add_command(
        "extend",
        _extend,
        "add new workbooks to a database",
        **workbooks_arg,
        **database_arg,
    )
    extend.add_argument("--cabins", **cabin_options)

    repair = add_command(
        "repair",
        _repair,
        "write a consistent copy of a database",
        **database_arg,
        **output_arg,
    )
    repair.add_argument("--cabins", **cabin_options)

    ingest = add_command(
        "ingest",
        _ingest,
        "append arriving workbooks",
        workbooks="the folder to watch",
        **output_arg,
    )
    ingest.add_argument(
        "--every", help="keep watching at an interval such as '1 minute'"
    )

    query = add_command(
        "query", _query, "run a ready-made query", dataset="a folder of Parquet tables"
    )
    summaries = {
        name: query_fn.__doc__.splitlines()[0]
        for name, query_fn in all_queries().items()
    }
    query.formatter_class = argparse.RawDescriptionHelpFormatter
    query.epilog = "\n".join(
        f"{name}\n    {summary}" for name, summary in summaries.items()
    )
    query.add_argument(
        "name", choices=summaries, metavar="name", help="one of the queries below"
    )
    query.add_argument(
        "--output", help="store the result in this folder instead of printing it"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    try:
        args.run(create_session(args.master), args)
    except (ValueError, FileNotFoundError, PySparkException) as error:
        print(f"seatledger: {error}", file=sys.stderr)
        return 1
    return 0
