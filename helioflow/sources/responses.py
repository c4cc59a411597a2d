"""Landed response files as a Spark data source, empty files included.

Spark's own file scans skip empty files, but a request that brought no body is a poll
like any other and has to show up in reports of failures and outages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

#: Poll folders that one task lists and reads.
POLLS_PER_TASK = 1000
#: Bytes of bodies after which a task hands its rows on.
BATCH_BYTES = 8 << 20

_ROWS = pa.schema(
    [
        ("feed", pa.string()),
        ("poll_id", pa.string()),
        ("status", pa.string()),
        ("modificationTime", pa.timestamp("us", "UTC")),
        ("content", pa.binary()),
    ]
)


def _open(path: str) -> tuple[pafs.FileSystem, str]:
    """Arrow's file system for a path or URI, and the path inside it."""
    if "://" not in path:
        return pafs.LocalFileSystem(), path.removeprefix("file:")
    return pafs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _inside(fs: pafs.FileSystem, folder: str, recursive: bool = False) -> Iterator[pafs.FileInfo]:
    """What a folder holds, without hidden and temporary entries."""
    found = fs.get_file_info(pafs.FileSelector(folder, recursive=recursive))
    return (entry for entry in found if not entry.base_name.startswith((".", "_")))


def _folder_values(path: str) -> dict[str, str | None]:
    """The ``name=value`` folders of a path."""
    pairs = (part.split("=", 1) for part in path.split("/")[:-1] if "=" in part)
    return {name: None if value == "__HIVE_DEFAULT_PARTITION__" else unquote(value) for name, value in pairs}


@dataclass
class PollFolders(InputPartition):
    folders: list[str]


class _Reader(DataSourceReader):
    def __init__(self, path: str):
        self.path = path

    def partitions(self) -> list[PollFolders]:
        """Folder names only; the files are listed by the tasks that read them."""
        fs, root = _open(self.path)
        feeds = [entry.path for entry in _inside(fs, root) if not entry.is_file]
        polls = sorted(entry.path for feed in feeds for entry in _inside(fs, feed) if not entry.is_file)
        return [PollFolders(polls[at : at + POLLS_PER_TASK]) for at in range(0, len(polls), POLLS_PER_TASK)] or [PollFolders([])]

    def read(self, partition: PollFolders) -> Iterator[pa.RecordBatch]:
        fs, _ = _open(self.path)
        rows, size = [], 0
        for folder in partition.folders:
            for entry in _inside(fs, folder, recursive=True):
                if not entry.is_file:
                    continue
                with fs.open_input_stream(entry.path) as file:
                    content = file.read()
                rows.append(_folder_values(entry.path) | {"modificationTime": entry.mtime, "content": content})
                size += len(content)
                if size >= BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _ROWS)
                    rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_pylist(rows, _ROWS)


class ResponseFiles(DataSource):
    """Every file ``<path>/feed=<feed>/poll_id=<id>/status=<code>/<name>`` as one row."""

    @classmethod
    def name(cls) -> str:
        return "landed_responses"

    def schema(self) -> str:
        return "feed string, poll_id string, status string, modificationTime timestamp, content binary"

    def reader(self, schema) -> DataSourceReader:
        return _Reader(self.options["path"])
