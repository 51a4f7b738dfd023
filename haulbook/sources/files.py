"""List folders and read byte ranges on the executors.

Spark's file sources skip empty files and names starting with ``_`` or ``.``, both of which occur
in carrier folders. Each file is described by its ``path``, relative to a root folder, and ``size``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import BinaryType, StructField, StructType

from haulbook.storage import resolve_arrow_path, qualify_path
from haulbook.workspace import materialize

_ENTRY_COLUMNS = "path string, is_file boolean, size long, modified_at timestamp_ntz"
_ENTRY_SCHEMA = pa.schema(
    {
        "path": "string",
        "is_file": "bool",
        "size": "int64",
        "modified_at": "timestamp[us]",
    }
)
_REST_OF_LINE = re.compile(rb"[^\r\n]*[\r\n]?")
_BATCH_ENTRIES = 10_000
_BATCH_BYTES = 16 << 20
_LOOK_AHEAD_BYTES = 64 << 10


def list_files(spark: SparkSession, root: str, depth: int | None = 0) -> DataFrame:
    """List the files exactly ``depth`` levels below ``root``, or recursively if it is None.

    Folders are listed in parallel, and a missing root is treated as empty. Returns ``path``,
    ``size``, ``file_name`` and ``modified_at``.
    """
    list_folders = partial(_list_folders, qualify_path(spark, root))
    entries = spark.sql("SELECT '' AS path, false AS is_file")
    levels = []
    while depth is None or len(levels) <= depth:
        folders = entries.filter(~col("is_file")).select("path")
        if depth is None and folders.isEmpty():
            break
        entries = folders.mapInArrow(list_folders, _ENTRY_COLUMNS)
        entries = entries.repartition(spark.sparkContext.defaultParallelism, "path")
        levels.append(entries := materialize(entries) if depth is None else entries)
    files = reduce(DataFrame.union, levels[depth:]).filter("is_file")
    file_name = substring_index("path", "/", -1)
    return files.select("path", "size", file_name.alias("file_name"), "modified_at")


def read_line_ranges(ranges: DataFrame, root: str) -> DataFrame:
    """Add ``content``: the lines of ``path`` that begin in the byte range ``start`` to ``stop``.

    ``stop`` is exclusive, and both CR and LF terminate a line. Contiguous ranges covering a file
    therefore return each byte exactly once.
    """
    read_ranges = partial(_read_ranges, qualify_path(ranges.sparkSession, root))
    schema = StructType([*ranges.schema, StructField("content", BinaryType())])
    return ranges.mapInArrow(read_ranges, schema)


def _list_folders(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_arrow_path(location)
    prefixes = (
        f"{path}/" if path else "" for b in batches for path in b["path"].to_pylist()
    )
    entries = (
        (prefix + info.base_name, info.is_file, info.size, info.mtime)
        for prefix in prefixes
        for info in file_system.get_file_info(fs.FileSelector(f"{root}/{prefix}", True))
    )
    while chunk := list(islice(entries, _BATCH_ENTRIES)):
        yield pa.record_batch(list(map(list, zip(*chunk))), schema=_ENTRY_SCHEMA)


def _read_ranges(
    location: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_arrow_path(location)
    for batch in batches:
        contents, n_bytes = [], 0
        for n_read, row in enumerate(
            batch.select(["path", "start", "stop"]).to_pylist(), 1
        ):
            with file_system.open_input_file(f"{root}/{row['path']}") as file:
                contents.append(_read_lines(file, row["start"], row["stop"]))
            n_bytes += len(contents[-1])
            if n_bytes >= _BATCH_BYTES or n_read == len(batch):
                rows = batch.slice(n_read - len(contents), len(contents))
                yield rows.append_column("content", pa.array(contents, pa.binary()))
                contents, n_bytes = [], 0


def _read_lines(file: pa.NativeFile, start: int, stop: int) -> bytes:
    if start == 0:
        parts = [file.read(stop)]
    else:
        file.seek(start - 1)
        data = file.read(stop - start + 1)
        parts = [data[_REST_OF_LINE.match(data).end() :]]
    while parts[-1] and not parts[-1].endswith((b"\n", b"\r")):
        parts.append(_REST_OF_LINE.match(file.read(_LOOK_AHEAD_BYTES))[0])
    return b"".join(parts)
