"""Track each file's current workbook and trips as corrections are uploaded under the same name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, to_json, when
from pyspark.sql.types import StructType

from haulbook.jobs.conversions import build_upload_path, write_named_workbooks
from haulbook.operators.joins import join_dimension
from haulbook.plans.reports.bundle import OK, TRIP_SCHEMA
from haulbook.plans.reports.intake import IngestedFiles
from haulbook.sinks.runs import Run
from haulbook.sinks.views import MaterializedView, View

_VERSION_SCHEMA = (
    "file string, upload_id long, carrier string, file_name string, received_at timestamp_ntz, "
    "status string, reason string, workbook_name string, workbook string"
)
_UPLOAD_TRIPS_SCHEMA = f"upload_id long, {TRIP_SCHEMA}"


def _with_current_version(versions: DataFrame) -> DataFrame:
    latest_upload_id = F.max(struct("received_at", "upload_id"))["upload_id"].alias(
        "current_upload_id"
    )
    current_ids = (
        versions.filter(col("status") == OK).groupBy("file").agg(latest_upload_id)
    )
    is_current = col("upload_id") == col("current_upload_id")
    return join_dimension(
        versions.distinct(), current_ids, ["file"], "left"
    ).withColumns(
        {name: when(is_current, col(name)) for name in ("workbook_name", "workbook")}
    )


class FileVersions(MaterializedView):
    """Upload versions in one output location. `rows` is their ledger, with ``current_upload_id``.

    Uploads with the same non-null carrier and file name are versions of one file. The current
    version is the latest valid one, so a failed correction replaces nothing. Only that version's
    row has a ``workbook`` path; the workbook stays in the ``files`` folder of the run that wrote it.
    """

    def __init__(self, spark: SparkSession, output: str):
        ledger_schema = f"{_VERSION_SCHEMA}, current_upload_id long"
        view = View(("file",), _VERSION_SCHEMA, ledger_schema, _with_current_version)
        super().__init__(spark, output, view)

    def unseen(self, uploads: DataFrame) -> DataFrame:
        """Return the ``uploads`` that are not in the ledger yet."""
        existing_ids = self.facts_of(_with_file_key(uploads)).select("upload_id")
        return join_dimension(uploads, existing_ids, ["upload_id"], "anti")

    def add(self, ingested: IngestedFiles, name: str = "") -> None:
        """Atomically write the workbooks, trips and ledger rows of `unseen` uploads."""
        with self.runs.new_run(name=name) as run:
            trips, ledger = write_named_workbooks(run, ingested, build_upload_path())
            run.write(
                "trips", trips.select(*StructType.fromDDL(_UPLOAD_TRIPS_SCHEMA).names)
            )
            self.write(run, _with_file_key(ledger))

    def workbooks(self) -> DataFrame:
        """Return the ledger row of each file's current version."""
        return self.rows().filter(col("workbook").isNotNull())

    def trips(self) -> DataFrame:
        """Return the trips of the current versions."""
        current_ids = self.workbooks().select("upload_id")
        return join_dimension(
            self.runs.read("trips", _UPLOAD_TRIPS_SCHEMA),
            current_ids,
            ["upload_id"],
            "semi",
        )

    def rewrite(self, run: Run) -> None:
        """Write the ledger and the current trips into ``run``."""
        super().rewrite(run)
        run.write("trips", self.trips())


def _with_file_key(uploads: DataFrame) -> DataFrame:
    has_natural_key = col("carrier").isNotNull() & col("file_name").isNotNull()
    file_key = struct(
        "carrier", "file_name", when(~has_natural_key, col("upload_id")).alias("id")
    )
    return uploads.withColumn("file", to_json(file_key))
