"""Command line for the reports, analyses and maintenance jobs."""

import argparse
import inspect
import sys
from collections.abc import Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from routebook import catalog
from routebook.plans import exports
from routebook.plans.backfill import Backfill
from routebook.plans.ingest import add_feeds
from routebook.session import build_session
from routebook.sources.attributes import scan_route_attributes
from routebook.sources.csv_files import list_feed_folders
from routebook.sources.downloads import download_feeds, read_archive_files
from routebook.sources.tables import Timetables, empty_route_attributes, read_table
from routebook.streaming.archives import ArchiveReports
from routebook.streaming.feeds import (
    CurrentRoutes,
    WeeklyDownloadStream,
    VolumeAlertStream,
)
from routebook.streaming.trips import TripCountStream, TripMetricsStream

REPORTS = {
    "weekday": (
        exports.weekday_trips_from_archives,
        exports.weekday_trips_from_folders,
    ),
    "volume": (
        exports.service_volume_from_archives,
        exports.service_volume_from_folders,
    ),
    "profile": (
        exports.route_profile_from_archives,
        exports.route_profile_from_folders,
    ),
}
STREAMS = {
    "archive-reports": lambda spark, output_dir, tables_dir: ArchiveReports(
        spark, output_dir
    ),
    "current-routes": CurrentRoutes,
    "volume-alerts": VolumeAlertStream,
    "download-weeks": lambda spark, output_dir, tables_dir: WeeklyDownloadStream(
        spark, output_dir
    ),
    "trip-counts": lambda spark, output_dir, tables_dir: TripCountStream(
        spark, output_dir, read_table(spark, tables_dir, "calendar")
    ),
    "trip-measures": lambda spark, output_dir, tables_dir: TripMetricsStream(
        spark, output_dir
    ),
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if any input had to be skipped."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        return _list_queries()
    spark_conf = dict(setting.split("=", 1) for setting in options.conf)
    return options.action(build_session(options.master, spark_conf), options) or 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="routebook", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--conf", action="append", default=[], metavar="KEY=VALUE")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the queries that 'run' knows.")

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        return subparser

    download = add_command("download", _download)
    download.add_argument("sources", help="CSV with the columns publisher_id and url")
    download.add_argument("out", help="folder for the ZIP files")
    download.add_argument(
        "--authority", type=Path, help="PEM file of a further root certificate"
    )
    download.add_argument(
        "--refresh", action="store_true", help="fetch today's files again"
    )

    report = add_command("report", _report)
    report.add_argument("kind", choices=REPORTS)
    report.add_argument("archives", help="a ZIP file, or a folder of them")
    report.add_argument("out", help="folder for the CSV files")
    report.add_argument(
        "--attributes", help="CSV of route attributes to add to the profile"
    )
    report.add_argument(
        "--unzipped",
        action="store_true",
        help="read <archives>/<feed id>/*.txt, not ZIP files",
    )

    ingest = add_command("ingest", _ingest)
    ingest.add_argument("archives", help="a ZIP file, or a folder of them")
    ingest.add_argument("tables", help="folder of stored tables; it need not exist yet")

    run = add_command("run", _run_query)
    run.add_argument("query", choices=catalog.get_all_queries(), metavar="query")
    run.add_argument("tables", help="folder of stored tables")
    run.add_argument(
        "--out", help="new folder for the result as Parquet; otherwise it is shown"
    )

    backfill = add_command("backfill", _backfill)
    backfill.add_argument("tables", help="folder of stored tables")
    backfill.add_argument("out", help="folder for the report tables and the ledger")
    backfill.add_argument(
        "--before", type=date.fromisoformat, help="only feeds before this day"
    )

    stream = add_command("stream", _run_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument(
        "tables", help="folder of stored tables, to which files are being added"
    )
    stream.add_argument("out", help="folder for the job's tables and progress")
    stream.add_argument(
        "--every", help="keep polling at this interval, such as '5 minutes'"
    )
    return parser


def _list_queries() -> int:
    for package in catalog.PACKAGES:
        print(package)
        for name, query in catalog.get_package_queries(package).items():
            print(f"  {name:30}{inspect.getdoc(query).splitlines()[0]}")
    return 0


def _report_failures(failures: DataFrame) -> int:
    failure_count = failures.count()
    if failure_count:
        print(f"{failure_count} failed:", file=sys.stderr)
        failures.show(truncate=False)
    return int(failure_count > 0)


def _join_archive_files(df: DataFrame, archives: DataFrame) -> DataFrame:
    archive_paths = archives.selectExpr("archive_id", "path AS archive")
    return archive_paths.join(df, "archive_id").drop("archive_id")


def _download(spark: SparkSession, options: argparse.Namespace) -> int:
    """Download today's ZIP file from each publisher."""
    sources = spark.read.csv(options.sources, header=True)
    ca_cert = options.authority and options.authority.read_text()
    downloads = download_feeds(
        sources, options.out, date.today(), ca_cert, options.refresh
    )
    return _report_failures(
        downloads.filter("outcome NOT IN ('downloaded', 'present')")
    )


def _report(spark: SparkSession, options: argparse.Namespace) -> int:
    """Write one of the three route reports for each ZIP file or unzipped feed."""
    export_from_archives, export_from_folders = REPORTS[options.kind]
    export_args = [options.out]
    if options.kind == "profile":
        route_attributes = empty_route_attributes(spark)
        if options.attributes:
            route_attributes = scan_route_attributes(spark, options.attributes)
        export_args = [route_attributes, options.out]
    if options.unzipped:
        feeds = list_feed_folders(spark, options.archives)
        export_from_folders(feeds, options.archives, *export_args).files.show(
            truncate=False
        )
        return 0
    archives = read_archive_files(spark, options.archives)
    export = export_from_archives(archives, *export_args)
    _join_archive_files(export.files, archives).show(truncate=False)
    return _report_failures(_join_archive_files(export.failures, archives))


def _ingest(spark: SparkSession, options: argparse.Namespace) -> int:
    """Ingest new ZIP files into a folder of stored tables."""
    archives = read_archive_files(spark, options.archives)
    return _report_failures(
        _join_archive_files(add_feeds(archives, options.tables), archives)
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a query on a folder of stored tables."""
    result = catalog.get_all_queries()[options.query](spark, options.tables)
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show()


def _backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Backfill all three reports for every feed that does not have them yet."""
    Backfill(spark, options.out).run(
        Timetables.read(spark, options.tables), options.before
    )


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job until it has caught up, or keep it running."""
    job = STREAMS[options.job](spark, options.out, options.tables)
    job.start(
        f"{options.tables}/{job.source}.parquet", options.every
    ).awaitTermination()
