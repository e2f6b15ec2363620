"""Run a job from the command line; Spark's own settings come from spark-submit."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from chargeloom.functions.file_names import CSV_FILES, DELIMITED_FILES
from chargeloom.operators.heads import PREAMBLE_RECORDS
from chargeloom.operators.layouts import HeaderMatching
from chargeloom.payers.matching import ADDED_COLUMNS, MATCH_THRESHOLD
from chargeloom.plans import database_load, exports, recovery, rewriting
from chargeloom.plans.folder_job import FolderJob
from chargeloom.plans.gatekeeping import FileValidator
from chargeloom.plans.ingest import ChargesTable, Ingest, Loader
from chargeloom.plans.metadata_log import METADATA_TABLE, MetadataLog, log_metadata
from chargeloom.plans.rescue import FallbackLoader
from chargeloom.plans.routing import route_by_layout
from chargeloom.queries.catalog import QUERIES
from chargeloom.reporting import LOGGER
from chargeloom.session import build_session
from chargeloom.sources.archive import Archive
from chargeloom.sources.database import Database
from chargeloom.sources.landing import LandingFolder
from chargeloom.sources.tables import InputTables
from chargeloom.sources.warehouse import Warehouse
from chargeloom.streaming.files import start_folder_job


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Log, gate, repair, standardize, unpivot and load a landing folder."""
    job = _ingest(spark, args)
    if args.database:
        _get_database_tables(spark, args).ingest(job).where("error IS NOT NULL").show(
            truncate=False
        )
    else:
        _run_job(job, args.watch)


def rescue(spark: SparkSession, args: Namespace) -> None:
    """Load the files that gave an ingest no charges, whatever precedes their header."""
    first_try = _ingest(spark, args)
    warehouse = _get_warehouse(spark, args)
    job = FallbackLoader(first_try, warehouse, args.into, args.output, args.preamble)
    job.run()
    job.still_without_charges().show(truncate=False)


def load(spark: SparkSession, args: Namespace) -> None:
    """Load a file or folder as it is, without gate or column standardization."""
    Loader(
        _get_landing_folder(spark, args),
        _get_warehouse(spark, args),
        args.table,
        _get_payer_prefixes(spark, args),
    ).run()


def gate(spark: SparkSession, args: Namespace) -> None:
    """Check files for two metadata records and a header, and quarantine those that fail."""
    _run_job(
        FileValidator(
            _get_landing_folder(spark, args), _get_warehouse(spark, args), args.table
        ),
        args.watch,
    )


def log_hospitals(spark: SparkSession, args: Namespace) -> None:
    """Log each file's hospital details."""
    log_metadata(
        _get_landing_folder(spark, args), _get_warehouse(spark, args), args.table
    )


def route(spark: SparkSession, args: Namespace) -> None:
    """Copy files into one folder per layout, and list those that fit none."""
    matching = HeaderMatching(
        preamble=PREAMBLE_RECORDS if args.preamble is None else args.preamble
    )
    folder = _get_landing_folder(spark, args, DELIMITED_FILES)
    routes = route_by_layout(folder, args.output, args.dry_run, matching)
    routes.select("file_path", "destination").show(truncate=False)


def repair(spark: SparkSession, args: Namespace) -> None:
    """Rewrite ready files without their preamble and with ragged rows repaired."""
    rewriting.write_repaired_files(
        _get_landing_folder(spark, args).read(), args.output, args.preamble
    )


def standardize_columns(spark: SparkSession, args: Namespace) -> None:
    """Rewrite ready files with standard column names and without notes columns."""
    deliveries = _get_landing_folder(spark, args).read()
    rewriting.write_standardized_files(
        deliveries, args.output, args.clean_values, args.preamble
    )


def export(spark: SparkSession, args: Namespace) -> None:
    """Export description, code, code type and payer of the charges as CSV."""
    charges = _read_charges(spark, args)
    chosen = exports.filter_by_codes(charges, args.codes) if args.codes else charges
    exports.export_charges(chosen, args.output, "gzip" if args.gzip else "none")


def standardize_payers(spark: SparkSession, args: Namespace) -> None:
    """Standardize the payer names in a CSV file or export."""
    standard = rules = None
    if args.lists:
        tables = InputTables(spark, args.lists)
        standard = tables["payer_canon"]
        rules = tables["payer_rules"]
    cleaned = exports.standardize_payer_names(
        spark,
        args.csv,
        args.column,
        standard=standard,
        rules=rules,
        threshold=args.threshold,
        added_columns=args.added_columns,
        replace=args.replace,
        output=args.output,
    )
    cleaned.show(truncate=60)


def recover(spark: SparkSession, args: Namespace) -> None:
    """Copy the files that were logged but never loaded from an archive to a landing folder."""
    metadata = _read_metadata(spark, args)
    charges = _read_charges(spark, args)
    archive = Archive.at(spark, args.archive)
    recovery.restore_missing_files(
        metadata,
        charges,
        archive,
        args.landing,
        args.output,
        dry_run=args.dry_run,
        move=args.move,
    )


def to_database(spark: SparkSession, args: Namespace) -> None:
    """Send the loads that it lacks to the database named in spark.chargeloom.jdbc.url."""
    tables = _get_database_tables(spark, args)
    sent = tables.send_new(_read_charges(spark, args), _read_metadata(spark, args))
    sent.where("error IS NOT NULL").show(truncate=False)


def query(spark: SparkSession, args: Namespace) -> None:
    """Show the first rows of a ready-made query, or write all of them as Parquet."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


def build_parser() -> ArgumentParser:
    """The parser of all commands; each sets ``command`` to the function that runs it."""
    parser = ArgumentParser(prog="chargeloom", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *option_groups: Callable[[ArgumentParser], None]
    ) -> None:
        name = command.__name__.replace("_", "-")
        text = command.__doc__
        added = commands.add_parser(name, help=text, description=text)
        added.set_defaults(command=command, database=False)
        for add_options in option_groups:
            add_options(added)

    add(ingest, _ingest_options, _destination_options)
    add(rescue, _ingest_options, _rescue_options, _output_option, _preamble_option)
    add(load, _folder_options, _table_options, _prefix_options)
    add(gate, _folder_options, _table_options, _watch_option)
    add(log_hospitals, _folder_options, _table_options)
    add(route, _folder_options, _output_option, _preamble_option, _dry_run_option)
    add(repair, _folder_options, _output_option, _preamble_option)
    add(
        standardize_columns,
        _folder_options,
        _output_option,
        _preamble_option,
        _cleaning_option,
    )
    add(export, _any_source_options, _export_options, _output_option)
    add(standardize_payers, _matching_options, _output_option)
    add(
        recover, _recovery_options, _any_source_options, _output_option, _dry_run_option
    )
    add(to_database, _source_options)
    add(query, _query_options)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    LOGGER.setLevel(logging.INFO)
    args.command(SparkSession.getActiveSession() or build_session(), args)


def _folder_options(parser: ArgumentParser) -> None:
    parser.add_argument("folder", help="a landing folder, or one file")
    parser.add_argument(
        "--pattern", action="append", help="file names to take, such as '*.csv'"
    )
    parser.add_argument("--flat", action="store_true", help="leave out subfolders")


def _add_schema_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--schema", default="prices", help="the tables' schema in Spark's catalog"
    )
    parser.add_argument("--location", help="the folder of that schema")


def _table_options(parser: ArgumentParser) -> None:
    parser.add_argument("--table", required=True, help="the table to write")
    _add_schema_options(parser)


def _ingest_options(parser: ArgumentParser) -> None:
    for add_options in (
        _folder_options,
        _table_options,
        _metadata_option,
        _prefix_options,
    ):
        add_options(parser)


def _destination_options(parser: ArgumentParser) -> None:
    mode = parser.add_mutually_exclusive_group()
    mode.add_argument(
        "--database", action="store_true", help="also send new files to the database"
    )
    _watch_option(mode)
    _add_database_options(parser)


def _rescue_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--into", required=True, help="the table for the rescued charges"
    )


def _add_database_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--database-tables",
        nargs=2,
        default=(database_load.CHARGES_TABLE, database_load.METADATA_TABLE),
        metavar=("CHARGES", "METADATA"),
        help="the names of the two tables in the database",
    )


def _source_options(parser: ArgumentParser, with_database: bool = False) -> None:
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--table", help="read the charges table that an ingest wrote")
    source.add_argument("--data", help="read a folder of input tables")
    if with_database:
        source.add_argument(
            "--database", action="store_true", help="read the configured database"
        )
    _metadata_option(parser)
    _add_schema_options(parser)
    _add_database_options(parser)


def _any_source_options(parser: ArgumentParser) -> None:
    _source_options(parser, with_database=True)


def _export_options(parser: ArgumentParser) -> None:
    parser.add_argument("--codes", nargs="+", help="only these billing codes")
    parser.add_argument("--gzip", action="store_true", help="compress the files")


def _matching_options(parser: ArgumentParser) -> None:
    parser.add_argument("csv", help="a CSV file or folder with a header")
    parser.add_argument(
        "--column", default="payer_name", help="the column of payer names"
    )
    parser.add_argument(
        "--threshold", type=float, default=MATCH_THRESHOLD, help="from 0 to 100"
    )
    parser.add_argument(
        "--added-columns", nargs=3, default=ADDED_COLUMNS, metavar="NAME"
    )
    parser.add_argument(
        "--replace", action="store_true", help="overwrite matched spellings"
    )
    lists = parser.add_mutually_exclusive_group(required=True)
    lists.add_argument(
        "--lists", help="a folder with the tables payer_canon and payer_rules"
    )
    lists.add_argument(
        "--derive-list", action="store_true", help="use the commonest forms"
    )


def _recovery_options(parser: ArgumentParser) -> None:
    parser.add_argument("archive", help="the folder to search")
    parser.add_argument("landing", help="the folder to copy to")
    parser.add_argument(
        "--move", action="store_true", help="take the files out of the archive"
    )


def _query_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="%(choices)s"
    )
    parser.add_argument("--data", required=True, help="the folder of input tables")
    parser.add_argument("--output", help="a new folder for the result")


def _metadata_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--metadata-table", default=METADATA_TABLE, help="the hospitals' details"
    )


def _prefix_options(parser: ArgumentParser) -> None:
    parser.add_argument("--lists", help="a folder with the table payer_prefixes")
    parser.add_argument(
        "--payer",
        action="append",
        default=[],
        help="a payer name that may begin a column's text",
    )


def _preamble_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--preamble", type=int, help="the records before every file's header"
    )


def _output_option(parser: ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="the folder to write")


def _watch_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--watch", action="store_true", help="look for new files every 30 seconds"
    )


def _cleaning_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--clean-values", action="store_true", help="strip padding, commas and %%"
    )


def _dry_run_option(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--dry-run", action="store_true", help="plan the copies, but make none"
    )


def _get_landing_folder(
    spark: SparkSession, args: Namespace, default_patterns: tuple[str, ...] = CSV_FILES
) -> LandingFolder:
    patterns = tuple(args.pattern or default_patterns)
    return LandingFolder(spark, args.folder, patterns, recursive=not args.flat)


def _get_warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.schema, args.location)


def _get_payer_prefixes(spark: SparkSession, args: Namespace) -> Sequence[str]:
    return args.payer + (
        InputTables(spark, args.lists).payer_prefixes() if args.lists else []
    )


def _ingest(spark: SparkSession, args: Namespace) -> Ingest:
    folder = _get_landing_folder(spark, args)
    warehouse = _get_warehouse(spark, args)
    return Ingest(
        folder,
        warehouse,
        args.table,
        _get_payer_prefixes(spark, args),
        args.metadata_table,
    )


def _run_job(job: FolderJob, watch: bool) -> None:
    if watch:
        start_folder_job(job, watch=True).awaitTermination()
    else:
        job.run()


def _get_database_tables(
    spark: SparkSession, args: Namespace
) -> database_load.DatabaseTables:
    return database_load.DatabaseTables(
        Database.from_settings(spark), *args.database_tables
    )


def _read_charges(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.database:
        return _get_database_tables(spark, args).read_charges()
    if args.data:
        return InputTables(spark, args.data)["staged_charges"]
    return ChargesTable(_get_warehouse(spark, args), args.table).read()


def _read_metadata(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.database:
        return _get_database_tables(spark, args).read_metadata()
    if args.data:
        return InputTables(spark, args.data)["hospital_metadata"]
    return MetadataLog(_get_warehouse(spark, args), args.metadata_table).logged.read()
