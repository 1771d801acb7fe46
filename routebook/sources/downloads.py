"""Download publishers' ZIP files to shared storage and read them back."""

import http.client
import shutil
import ssl
import urllib.request
from collections.abc import Iterator
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from routebook.functions.clocks import parse_compact_date
from routebook.functions.expressions import aliased_columns
from routebook.operators.generators import generate_rows
from routebook.operators.skew import estimate_task_count
from routebook.task_files import TaskFileSystem
from routebook.workspace import qualify_uri, materialize

TIMEOUT_SECONDS = 120
MAX_LOADED_BYTES = 64 << 20
_OUTCOMES_SCHEMA = "publisher_id bigint, url string, outcome string"
_DOWNLOAD_PATH_PATTERN = r"/(-?[0-9]+)/([0-9]{8})\.zip$"


def download_feeds(
    sources: DataFrame,
    folder: str,
    snapshot_date: date,
    authority: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Download each publisher's ``url`` to ``<folder>/<publisher_id>/<YYYYMMDD>.zip``.

    Existing files are skipped unless ``refresh`` is set. ``authority`` is an additional root CA
    certificate to trust, as PEM text. Returns the sources with an ``outcome`` column:
    ``downloaded``, ``present``, or the error message. A failed download does not stop the others.
    """
    spark = sources.sparkSession
    jobs = sources.select(
        *aliased_columns(publisher_id="bigint(publisher_id)"),
        "url",
        *aliased_columns(
            name=f"concat(bigint(publisher_id), '/{snapshot_date:%Y%m%d}.zip')"
        ),
    ).repartition(estimate_task_count(sources), "publisher_id")
    fetch_fn = partial(
        _fetch_archives,
        uri=qualify_uri(spark, folder),
        authority=authority,
        refresh=refresh,
    )
    return materialize(generate_rows(jobs, fetch_fn, _OUTCOMES_SCHEMA))


def _fetch_archives(
    jobs: Iterator[tuple], uri: str, authority: str | None, refresh: bool
) -> Iterator[tuple]:
    file_system = TaskFileSystem(uri)
    ssl_context = ssl.create_default_context()
    if authority:
        ssl_context.load_verify_locations(cadata=authority)
    for publisher_id, url, relative_path in jobs:
        outcome = "present"
        try:
            if refresh or not file_system.exists(relative_path):
                with (
                    urllib.request.urlopen(
                        url, timeout=TIMEOUT_SECONDS, context=ssl_context
                    ) as response,
                    file_system.create(relative_path) as file,
                ):
                    shutil.copyfileobj(response, file)
                outcome = "downloaded"
        except (OSError, ValueError, http.client.HTTPException) as error:
            outcome = f"{type(error).__name__}: {error}"
        yield publisher_id, url, outcome


def read_archive_files(
    spark: SparkSession, path: str, max_loaded_bytes: int = MAX_LOADED_BYTES
) -> DataFrame:
    """Read the ZIP files under ``path`` as ``feed_archives`` rows with a ``path`` column.

    The publisher and date are parsed from paths written by ``download_feeds``. Other files default
    to publisher 0 and their modification date. ``archive_id`` is the date followed by a hash of the
    path, modification time and length, so a re-downloaded file is a new archive and incremental
    scans can skip older dates. Files larger than ``max_loaded_bytes`` have a ``location`` instead
    of ``content``, and the task that unpacks them streams them from there.
    """
    files = spark.read.load(
        path, format="binaryFile", recursiveFileLookup=True, pathGlobFilter="*.zip"
    )
    publisher_sql, path_date_sql = (
        f"regexp_extract(path, r'{_DOWNLOAD_PATH_PATTERN}', {group})"
        for group in (1, 2)
    )
    snapshot_date_sql = (
        f"coalesce({parse_compact_date(path_date_sql)}, date(modificationTime))"
    )
    version_hash_sql = "xxhash64(path, modificationTime, length) >>> 17"
    metadata_cols = aliased_columns(
        archive_id=f"shiftleft(bigint(unix_date({snapshot_date_sql})), 47) + ({version_hash_sql})",
        publisher_id=f"coalesce(try_cast({publisher_sql} AS bigint), 0)",
        snapshot_date=snapshot_date_sql,
        fetched_at="modificationTime",
        landed_at="modificationTime",
    )
    loaded_df = files.filter(f"length <= {max_loaded_bytes}").select(
        *metadata_cols, "content", "path"
    )
    streamed_df = files.filter(f"length > {max_loaded_bytes}").select(
        *metadata_cols, "path", *aliased_columns(location="_metadata.file_path")
    )
    return loaded_df.unionByName(streamed_df, allowMissingColumns=True)
