"""Entry points that run the data quality audits on a folder of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from routebook.quality import audits, downloads, measures, report_bias, stop_times
from routebook.sources.tables import read_table, read_tables
from routebook.workspace import new_temp_path


def _read_tables_by_name(
    spark: SparkSession, folder: str, *names: str
) -> dict[str, DataFrame]:
    return dict(zip(names, read_tables(spark, folder, *names)))


def feed_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per feed in calendar, trips, routes and the weekday report."""
    tables = read_tables(spark, folder, "feeds", "trips", "calendar", "routes")
    return audits.count_feed_rows(*tables)


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find exact and conflicting duplicates by key, which repeat report rows and inflate counts."""
    return audits.find_duplicate_keys(
        **_read_tables_by_name(spark, folder, *audits.PRIMARY_KEYS)
    )


def broken_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows per feed with null or orphaned references, which the reports silently drop."""
    tables = _read_tables_by_name(
        spark, folder, "calendar", "routes", "trips", "stop_times", "stops"
    )
    return audits.find_broken_references(**tables)


def clean_stop_times(spark: SparkSession, folder: str) -> DataFrame:
    """Store valid, deduplicated stop times in minutes, and quarantine the rest."""
    raw_stop_times = read_table(spark, folder, "stop_times")
    return stop_times.clean_stop_times(
        raw_stop_times, new_temp_path(spark, "cleaned")
    ).kept


def stop_time_interpolation(spark: SparkSession, folder: str) -> DataFrame:
    """Interpolate missing stop times."""
    return stop_times.interpolate_times(read_table(spark, folder, "stop_times"))


def trip_timing_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Find trips with invalid times or distances."""
    return stop_times.find_timing_faults(read_table(spark, folder, "stop_times"))


def twin_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate trips listed under different trip ids."""
    return stop_times.twin_trips(*read_tables(spark, folder, "trips", "stop_times"))


def report_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each route's Monday total between the weekday and service volume reports."""
    tables = read_tables(spark, folder, "trips", "calendar", "routes")
    return report_bias.report_reconciliation(*tables)


def out_of_date_service_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of each route's Monday trips that had expired or were not yet valid."""
    return report_bias.out_of_date_share(
        *read_tables(spark, folder, "feeds", "trips", "calendar")
    )


def vehicle_km_overstatement(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the profile's daily kilometres with the sum of individual trip lengths."""
    tables = read_tables(spark, folder, "trips", "calendar", "stop_times")
    return report_bias.vehicle_km_overstatement(*tables)


def feed_change_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the tables whose content changed since the publisher's previous download."""
    tables = _read_tables_by_name(
        spark, folder, "feeds", "calendar", "routes", "trips", "stop_times"
    )
    return downloads.detect_changed_tables(**tables)


def feed_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag downloads that are likely incomplete or duplicated."""
    return downloads.detect_volume_anomalies(
        *read_tables(spark, folder, "feeds", "trips")
    )


def distance_unit_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each route's distances are in kilometres, based on its stop coordinates."""
    return measures.audit_distance_units(
        *read_tables(spark, folder, "trips", "stop_times", "stops")
    )


def midnight_wraps(spark: SparkSession, folder: str) -> DataFrame:
    """Find trips whose times wrap at midnight, with their corrected start and run time."""
    return measures.find_midnight_wraps(read_table(spark, folder, "stop_times"))
