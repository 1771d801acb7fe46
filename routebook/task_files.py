"""Streaming I/O on shared storage from Spark tasks, where the Hadoop client is unavailable."""

import io
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem

_READ_AHEAD_BYTES = 1 << 20


class TaskFileSystem:
    """A file system rooted at a fully qualified directory ``uri``: local, HDFS, S3, GCS or Azure."""

    def __init__(self, uri: str):
        self._storage, self._root = _resolve_filesystem(uri)

    def exists(self, relative_path: str) -> bool:
        """Return whether a file exists at ``relative_path`` under the root directory."""
        return self._storage.get_file_info(f"{self._root}/{relative_path}").is_file

    def move(self, src: str, dst: str) -> None:
        """Rename ``src`` to ``dst``, unless ``dst`` already exists from an earlier task attempt."""
        if not self.exists(dst):
            self._storage.create_dir(posixpath.dirname(f"{self._root}/{dst}"))
            self._storage.move(f"{self._root}/{src}", f"{self._root}/{dst}")

    @contextmanager
    def create(self, relative_path: str) -> Iterator[pa.NativeFile]:
        """Yield a stream to a hidden temporary file, renamed to ``relative_path`` on success."""
        parent_dir, filename = posixpath.split(f"{self._root}/{relative_path}")
        self._storage.create_dir(parent_dir)
        temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
        stream = self._storage.open_output_stream(temp_path, compression=None)
        try:
            with stream:
                yield stream
        except BaseException:
            self._storage.delete_file(temp_path)
            raise
        self._storage.move(temp_path, f"{parent_dir}/{filename}")


class ListedFileOpener:
    """Opens files by the URIs in Spark's file listings, caching one connection per file system."""

    def __init__(self):
        self._stores: dict[str, tuple[FileSystem, str]] = {}

    def stream(self, uri: str) -> BinaryIO:
        """Open a file for sequential reads, decompressing it by extension as Spark does."""
        file_system, path = self._locate(uri)
        return io.BufferedReader(file_system.open_input_stream(path))

    def seekable(self, uri: str) -> BinaryIO:
        """Open a file for random access without decompression, fetching byte ranges on demand."""
        file_system, path = self._locate(uri)
        return io.BufferedReader(file_system.open_input_file(path), _READ_AHEAD_BYTES)

    def under(self, uri: str, recursive: bool) -> Iterator[tuple[str, FileInfo]]:
        """Yield (suffix after ``uri``, file info) for each directory entry, or for a single file."""
        file_system, path = self._locate(uri)
        if (path_info := file_system.get_file_info(path)).is_file:
            yield "", path_info
            return
        for info in file_system.get_file_info(FileSelector(path, recursive=recursive)):
            yield quote(info.path.removeprefix(path)), info

    def _locate(self, uri: str) -> tuple[FileSystem, str]:
        parsed_uri = urlsplit(uri)
        base_uri = f"{parsed_uri.scheme}://{parsed_uri.netloc}/"
        if base_uri not in self._stores:
            self._stores[base_uri] = _resolve_filesystem(base_uri)
        file_system, root = self._stores[base_uri]
        return file_system, root.rstrip("/") + unquote(parsed_uri.path)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    # Arrow does not recognise Hadoop's s3a:// scheme.
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
