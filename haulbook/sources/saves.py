"""Select the latest saved version of each file in the carriers' input folders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from haulbook.functions.file_names import statement_month

FILE_KEY = ("carrier", "file_name")
SAVE_ORDER = ("saved_at", "report_id")


def get_current_files(saves: DataFrame) -> DataFrame:
    """Return the latest version of each file in a carrier's folder, excluding subfolders."""
    return (
        saves.filter(~col("file_name").contains("/"))
        .groupBy(*FILE_KEY)
        .agg(F.max(struct(*SAVE_ORDER)).alias("latest"), count("*").alias("n_saves"))
        .select(
            *FILE_KEY,
            "latest.report_id",
            col("latest.saved_at").cast("date").alias("saved_on"),
            "n_saves",
            statement_month(col("file_name")).alias("month"),
        )
    )


def get_monthly_files(saves: DataFrame) -> DataFrame:
    """Return the current files whose name parses as a statement month."""
    return get_current_files(saves).filter(col("month").isNotNull())
