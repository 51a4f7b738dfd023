"""The five tables of a statement archive, read with explicit schemas.

An archive is a folder that stores each table as ``<name>.parquet``, either a file or a folder.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from haulbook.operators.fill import RowOrder

WIDE_COLUMNS = tuple(f"col_{letter}" for letter in "abcdefghijklmno")

LINE_ORDER = RowOrder(keys=("report_id",), position=("line_no",))
PAGE_ORDER = RowOrder(
    keys=("report_id",), position=("page_no", "pos"), rows_per_step=64
)

# By default, a file stream silently skips files over a week older than the newest it has seen.
_UNLIMITED_FILE_AGE = "365000d"


@dataclass(frozen=True)
class Table:
    """A Parquet table with a known name and schema."""

    name: str
    schema: str

    def read(self, spark: SparkSession, location: str) -> DataFrame:
        """Read the table from ``location``."""
        return spark.read.schema(self.schema).parquet(location)

    def load(self, spark: SparkSession, archive: str) -> DataFrame:
        """Read the table from its standard path in an archive."""
        return self.read(spark, f"{archive}/{self.name}.parquet")

    def stream(
        self, spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Return a streaming DataFrame over the files that arrive in ``landing_dir``."""
        reader = spark.readStream.schema(self.schema).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(landing_dir)


LINES = Table("statement_lines", "report_id long, line_no long, line string")
WIDE_LINES = Table(
    "wide_lines",
    "report_id long, line_no long, "
    + ", ".join(f"{name} string" for name in WIDE_COLUMNS),
)
PAGES = Table(
    "statement_pages",
    "report_id long, page_no long, page_text string, extracted_at timestamp_ntz",
)
REPORT_FILES = Table(
    "report_files",
    "report_id long, carrier string, file_name string, saved_at timestamp_ntz",
)
UPLOADS = Table(
    "report_uploads",
    "upload_id long, carrier string, file_name string, received_at timestamp_ntz, content string",
)


def extract_first_column_lines(wide_lines: DataFrame) -> DataFrame:
    """Keep the first of the 15 columns as ``line``; only it holds vehicles, dates and totals."""
    return wide_lines.drop(*WIDE_COLUMNS[1:]).withColumnRenamed(WIDE_COLUMNS[0], "line")
