"""Write named files from skewed data, where one file may contain a large share of the text.

`write_files` shuffles all of a file's chunks to one task and sorts them there. Here chunks are
range-partitioned and sorted across the cluster, regardless of file boundaries, and each task
spools its range to a shared folder. The task that assembles a file receives one row per range and
only copies bytes.

Chunks that are already range-partitioned are spooled in place, so their text is never shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, spark_partition_id
from pyspark.sql.pandas.types import from_arrow_schema

from haulbook.sinks.files import BUFFER_BYTES, Encoder, iter_batch_rows, write_files
from haulbook.storage import create_folder, resolve_arrow_path, qualify_path
from haulbook.workspace import new_scratch_folder

COPY_BYTES = 4 << 20

_RANGE_KEY = ("section", "range_label", "range_no")
_EXTENT_SCHEMA = pa.schema(
    {
        "path": "string",
        "section": "int64",
        "range_label": "string",
        "range_no": "int64",
        "spool": "string",
        "start": "int64",
        "stop": "int64",
    }
)


def write_large_files(
    chunks: DataFrame, folder: str, order: Sequence[str], encode: Encoder
) -> DataFrame:
    """Return a lazy manifest that writes one file per ``path`` under ``folder`` when evaluated.

    A file's chunks are sorted by the numeric ``section`` column, if present, then by ``order``.
    ``encode`` receives each open file and its ``text`` as ``(section, bytes)`` tuples, which may
    be split at any byte offset.

    Input with ``range_label`` and ``range_no`` columns is treated as already range-partitioned.
    These columns must define the order of a section's ranges (nulls first), and all chunks of a
    range must be in the same partition.
    """
    if "section" not in chunks.columns:
        chunks = chunks.withColumn("section", lit(0))
    spark = chunks.sparkSession
    spool_folder = new_scratch_folder(spark, "spools")
    create_folder(spark, spool_folder)
    spools = _SpoolFiles(qualify_path(spark, spool_folder), encode)

    sort_key = ("path", "section", *order)
    if "range_no" not in chunks.columns:
        chunks = chunks.repartitionByRange(*sort_key).withColumns(
            {"range_label": lit(None).cast("string"), "range_no": spark_partition_id()}
        )
    sorted_chunks = chunks.sortWithinPartitions(*sort_key).select(
        "path", *_RANGE_KEY, col("text").cast("binary")
    )
    extents = sorted_chunks.mapInArrow(
        spools.write_range, from_arrow_schema(_EXTENT_SCHEMA)
    )
    return write_files(
        extents, folder, _RANGE_KEY, _EXTENT_SCHEMA.names[1:], spools.copy_into
    )


def _iter_validated_extents(extents: Iterator[tuple]) -> Iterator[tuple]:
    """Yield ``(section, spool, start, stop)`` for each sorted extent.

    Raises ``ValueError`` if a range has multiple extents, since their order would be undefined.
    """
    for (section, *_), range_extents in groupby(extents, itemgetter(0, 1, 2)):
        extent, *extra_extents = range_extents
        if extra_extents:
            raise ValueError(
                "The pieces of a range must lie together in one partition."
            )
        yield section, *extent[len(_RANGE_KEY) :]


class _SpoolFiles:
    """Manages a job's spool files. Each task attempt writes its own file, so they are immutable."""

    def __init__(self, location: str, encode: Encoder):
        self._location = location
        self._encode = encode
        self._opened: tuple[fs.FileSystem, str] | None = None

    def write_range(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Spool a task's sorted chunks and yield the byte offsets of each output file's ranges."""
        spool_id, extents = uuid.uuid4().hex, []
        file_system, path = self._locate(spool_id)
        with file_system.open_output_stream(path, buffer_size=BUFFER_BYTES) as file:
            for extent_key, chunks in groupby(
                iter_batch_rows(batches), itemgetter(0, 1, 2, 3)
            ):
                start = file.tell()
                file.writelines(map(itemgetter(4), chunks))
                extents.append((*extent_key, spool_id, start, file.tell()))
        if extents:
            yield pa.record_batch(list(map(list, zip(*extents))), schema=_EXTENT_SCHEMA)

    def copy_into(self, file: pa.NativeFile, extents: Iterator[tuple]) -> None:
        """Assemble one output file from its extents."""
        self._encode(file, self._read(_iter_validated_extents(extents)))

    def _read(self, extents: Iterator[tuple]) -> Iterator[tuple[int, bytes]]:
        for spool_id, spool_extents in groupby(extents, itemgetter(1)):
            file_system, path = self._locate(spool_id)
            with file_system.open_input_file(path) as file:
                for section, _, start, stop in spool_extents:
                    for offset in range(start, stop, COPY_BYTES):
                        yield section, file.read_at(
                            min(COPY_BYTES, stop - offset), offset
                        )

    def _locate(self, spool: str) -> tuple[fs.FileSystem, str]:
        self._opened = self._opened or resolve_arrow_path(self._location)
        file_system, folder = self._opened
        return file_system, f"{folder}/{spool}"
