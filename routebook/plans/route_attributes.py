"""Validate the user's attribute uploads and merge them into one current-state table."""

from pyspark.sql import DataFrame, SparkSession

from routebook.functions.expressions import aliased_columns
from routebook.plans.reports import PROFILE_COLUMNS
from routebook.schemas import PUBLISHER_ROUTE_KEY
from routebook.sinks.tables import (
    PUBLISHER_BUCKET_SQL,
    PartitionedTable,
    append_new_rows,
    read_if_present,
)
from routebook.sources.attributes import block_cells, describe_columns, upload_blocks

_ATTRIBUTE_VALUES_SCHEMA = (
    "publisher_id bigint, route_id string, attribute string, uploaded_at timestamp, "
    "file_id bigint, row_no bigint, value string, bucket int"
)
_REJECTED_SCHEMA = "file_id bigint, publisher_id bigint, reason string"
_REJECTION_REASON_SQL = """CASE WHEN size(header) = 0 THEN 'no header'
                  WHEN NOT array_contains(header, 'route_id') THEN 'no route_id column'
                  WHEN array_contains(header, '') THEN 'empty column name'
                  WHEN size(array_distinct(header)) < size(header) THEN 'repeated column name'
             END"""


def attribute_schemas(uploads: DataFrame) -> DataFrame:
    """Infer the schema of each upload, flagging column names reserved by the route profile."""
    reserved_names = [
        name for name in PROFILE_COLUMNS if name not in ("row_no", "route_id")
    ]
    blocks = upload_blocks(uploads.select("file_id", "body"))
    return describe_columns(
        blocks.filter("block IS NULL"), block_cells(blocks), reserved_names
    )


class AttributeStore:
    """Store for the latest value of each route attribute, across uploads with varying schemas.

    A record sets every column in its file's header, and an empty field clears the value. Cleared
    values are kept as tombstones, so a late-arriving older upload cannot restore them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._settings = PartitionedTable(
            spark, f"{folder}/settings", _ATTRIBUTE_VALUES_SCHEMA, "bucket"
        )
        self._quarantine = f"{folder}/quarantine"

    def load(self, uploads: DataFrame) -> None:
        """Upsert valid uploads and quarantine the rest. Idempotent and order-independent."""
        blocks = upload_blocks(uploads).select(
            "*", *aliased_columns(reason=_REJECTION_REASON_SQL)
        )
        headers = blocks.filter("block IS NULL").select(
            "file_id", "publisher_id", "reason"
        )
        append_new_rows(
            headers.filter("reason IS NOT NULL"), self._quarantine, ["file_id"]
        )

        cells = block_cells(blocks.filter("reason IS NULL")).filter(
            "name != 'route_id'"
        )
        self._settings.merge(
            cells.filter("route_id IS NOT NULL").selectExpr(
                "*", "name attribute", PUBLISHER_BUCKET_SQL
            ),
            lambda df: df.groupBy("bucket", *PUBLISHER_ROUTE_KEY, "attribute")
            .agg(
                *aliased_columns(
                    latest="max(struct(uploaded_at, file_id, row_no, value))"
                )
            )
            .select("*", "latest.*"),
        )

    def read(self) -> DataFrame:
        """Return the current non-null attribute values as strings, with their source file ids."""
        return (
            self._settings.read()
            .filter("value IS NOT NULL")
            .select(*PUBLISHER_ROUTE_KEY, "attribute", "value", "file_id")
        )

    def quarantine(self) -> DataFrame:
        """Return the rejected uploads with their rejection reasons."""
        return read_if_present(self._spark, self._quarantine, _REJECTED_SCHEMA)
