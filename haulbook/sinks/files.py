"""Write many named files, each assembled from ordered text chunks.

Spark's built-in writers generate their own file names and use the same header for every file.
Here Spark renders the text in parallel and sorts it by file, so each task only streams its chunks
to storage. For files of unbounded size, use `haulbook.sinks.large_files`.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import cache, partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, struct, to_csv

from haulbook.operators.expansion import repartition_for_explode
from haulbook.storage import create_folder, resolve_arrow_path, qualify_path

MANIFEST_SCHEMA = "path string, size long"
BUFFER_BYTES = 64 << 10

# Make Spark's CSV reader and writer escape quotes by doubling them and preserve whitespace.
CSV_OPTIONS = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

Encoder = Callable[[BinaryIO, Iterator[tuple]], None]


def write_files(
    pieces: DataFrame,
    folder: str,
    order: Sequence[Column | str],
    columns: Sequence[Column | str],
    encode: Encoder,
) -> DataFrame:
    """Return a lazy manifest that writes one file per ``path`` under ``folder`` when evaluated.

    ``encode`` receives each open file and the ``columns`` of its chunks, sorted by ``order``.
    Each file is written to a temporary path and renamed once complete, so a task can safely fail
    or be retried at any point.
    """
    create_folder(pieces.sparkSession, folder)
    sorted_chunks = repartition_for_explode(pieces, "path").sortWithinPartitions(
        "path", *order
    )
    write_partition = partial(
        _write_partition, qualify_path(pieces.sparkSession, folder), encode
    )
    return sorted_chunks.select("path", *columns).mapInArrow(
        write_partition, MANIFEST_SCHEMA
    )


def write_text_files(
    pieces: DataFrame,
    folder: str,
    order: Sequence[Column | str] = (),
    head: str = "",
) -> DataFrame:
    """Use `write_files` to write UTF-8 files containing ``head``, then each chunk's ``text``."""
    return write_files(
        pieces, folder, order, [col("text").cast("binary")], make_text_encoder(head)
    )


def write_csv_files(
    df: DataFrame, folder: str, fields: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Use `write_text_files` to write the ``fields`` columns of ``df`` as CSV with a header."""
    records = df.select("path", *order, csv_line(fields).alias("text"))
    return write_text_files(records, folder, order, csv_header(fields))


def csv_header(fields: Sequence[str]) -> str:
    """Return the CSV header line for ``fields``."""
    return ",".join(fields) + "\n"


def csv_line(fields: Sequence[str]) -> Column:
    """Serialize the ``fields`` columns as one newline-terminated CSV record."""
    return concat(to_csv(struct(*fields), CSV_OPTIONS), lit("\n"))


def make_text_encoder(head: str = "", tail: str = "") -> Encoder:
    """Return an encoder that writes ``head``, the bytes in each chunk's last field, and ``tail``."""
    return partial(_write_concatenated, head.encode(), tail.encode())


def iter_batch_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of a task's Arrow batches as tuples. Numeric columns must not contain nulls.

    Converting through NumPy avoids the Arrow scalar that ``to_pylist`` creates for every value.
    """
    for batch in batches:
        yield from zip(
            *[column.to_numpy(zero_copy_only=False).tolist() for column in batch]
        )


def _write_concatenated(
    head: bytes, tail: bytes, file: BinaryIO, pieces: Iterator[tuple]
) -> None:
    file.write(head)
    file.writelines(map(itemgetter(-1), pieces))
    file.write(tail)


def _write_partition(
    location: str, encode: Encoder, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = resolve_arrow_path(location)
    ensure_dir = cache(file_system.create_dir)
    paths, sizes = [], []
    for path, chunks in groupby(iter_batch_rows(batches), itemgetter(0)):
        if {"", ".", ".."} & set(path.split("/")):
            raise ValueError(f"{path!r} is not a plain path below the output folder.")
        target_path = f"{folder}/{path}"
        temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}.draft"
        ensure_dir(posixpath.dirname(target_path))
        with file_system.open_output_stream(
            temp_path, buffer_size=BUFFER_BYTES
        ) as file:
            encode(file, (chunk[1:] for chunk in chunks))
            sizes.append(file.tell())
        file_system.move(temp_path, target_path)
        paths.append(path)
    columns = [pa.array(paths, pa.string()), pa.array(sizes, pa.int64())]
    yield pa.record_batch(columns, ["path", "size"])
