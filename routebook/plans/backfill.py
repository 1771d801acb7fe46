"""Resumable backfill of all three reports for every stored feed."""

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from routebook.functions.expressions import aliased_columns
from routebook.operators.skew import lookup
from routebook.operators.snapshots import filter_to_feeds
from routebook.plans.reports import (
    route_profile_report,
    service_volume_report,
    weekday_trip_report,
)
from routebook.schemas import FEED_KEY
from routebook.sinks.tables import PartitionedTable, read_if_present
from routebook.sources.tables import Timetables
from routebook.workspace import materialize, run_concurrently

# Maps each report to the column that holds a route's Monday trip count.
REPORTS = {"weekday": "total", "volume": "monday_total", "profile": "monday_total"}

_LEDGER_SCHEMA = "feed_id bigint, snapshot_date date, run_no int"
_MONTH_SQL = "trunc(snapshot_date, 'month')"


@dataclass(frozen=True)
class Backfill:
    """A backfill whose folder holds one table per report and a ledger of completed feeds.

    Output is written before it is recorded in the ledger. A later run skips recorded feeds and
    overwrites any output of unrecorded ones, so an interruption never loses or duplicates rows.
    """

    spark: SparkSession
    folder: str

    def run(
        self, tables: Timetables, before: date | None = None, step_months: int = 3
    ) -> None:
        """Backfill all reports for all feeds, or only for feeds dated earlier than ``before``.

        Feeds are processed oldest first in batches of ``step_months`` months, so an interruption
        costs at most one batch per report.
        """
        (run_no,) = self.ledger().selectExpr("coalesce(max(run_no), 0) + 1").first()
        feeds = tables.feeds
        if before is not None:
            feeds = feeds.filter(col("snapshot_date") < before)

        def backfill_report(report_name: str) -> None:
            pending_feeds = self.pending(report_name, feeds)
            months = sorted(
                month
                for (month,) in pending_feeds.selectExpr(_MONTH_SQL)
                .distinct()
                .collect()
            )
            for start in range(0, len(months), step_months):
                batch = pending_feeds.filter(
                    expr(_MONTH_SQL).isin(months[start : start + step_months])
                )
                self.store(report_name, batch, tables)
                self.record(report_name, batch, run_no)

        run_concurrently(self.spark, backfill_report, list(REPORTS))

    def pending(self, report_name: str, feeds: DataFrame) -> DataFrame:
        """Return the feeds that have no ledger entry for the report."""
        return materialize(
            feeds.join(self._recorded(report_name), FEED_KEY, "left_anti")
        )

    def store(self, report_name: str, feeds: DataFrame, tables: Timetables) -> None:
        """Write the report for ``feeds``, overwriting any existing rows for those feeds."""
        feed_dates = feeds.selectExpr(
            "feed_id", "snapshot_date", f"{_MONTH_SQL} AS snapshot_month"
        )
        report_df = lookup(
            _compute_report(report_name, feeds, tables), feed_dates, FEED_KEY
        )
        table = PartitionedTable(
            self.spark,
            f"{self.folder}/{report_name}",
            report_df.schema,
            "snapshot_month",
        )
        table.replace_feeds(feed_dates, report_df)

    def record(self, report_name: str, feeds: DataFrame, run_no: int) -> None:
        """Append ledger entries that mark the report as complete for ``feeds``."""
        entries = feeds.select("feed_id", "snapshot_date", lit(run_no).alias("run_no"))
        entries.write.parquet(f"{self.folder}/ledger/{report_name}", mode="append")

    def ledger(self) -> DataFrame:
        """Return one row per completed feed and report, with the run that recorded it."""
        return reduce(DataFrame.union, map(self._recorded, REPORTS))

    def _recorded(self, report_name: str) -> DataFrame:
        entries = read_if_present(
            self.spark, f"{self.folder}/ledger/{report_name}", _LEDGER_SCHEMA
        )
        return entries.selectExpr(
            "feed_id", f"'{report_name}' AS report", "snapshot_date", "run_no"
        )

    def summary(self) -> DataFrame:
        """Return the ledger with ``rows_stored`` and ``monday_trips`` from the stored reports."""
        stored_reports = [
            read_if_present(
                self.spark,
                f"{self.folder}/{report_name}",
                f"feed_id bigint, {total_col} bigint",
            ).select(
                "feed_id", *aliased_columns(report=f"'{report_name}'", trips=total_col)
            )
            for report_name, total_col in REPORTS.items()
        ]
        report_stats = (
            reduce(DataFrame.unionByName, stored_reports)
            .groupBy("feed_id", "report")
            .agg(*aliased_columns(rows_stored="count(*)", monday_trips="sum(trips)"))
        )
        return self.ledger().join(report_stats, ["feed_id", "report"], "left").fillna(0)


def _compute_report(
    report_name: str, feeds: DataFrame, tables: Timetables
) -> DataFrame:
    *inputs, stop_times = filter_to_feeds(
        feeds, tables.trips, tables.calendar, tables.routes, tables.stop_times
    )
    if report_name == "weekday":
        return weekday_trip_report(*inputs)
    if report_name == "volume":
        return service_volume_report(*inputs)
    return route_profile_report(*inputs, stop_times, tables.routedata, feeds)
