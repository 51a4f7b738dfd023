"""Write the trips parsed with the corrected rules and quarantine invalid totals lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from haulbook.plans.statements import trips
from haulbook.plans.statements.rules import CORRECTED_RULES
from haulbook.sinks.runs import RunLog
from haulbook.workspace import materialize


def write_corrected_trips(lines: DataFrame, output: str) -> tuple[DataFrame, DataFrame]:
    """Overwrite the ``trips`` and ``quarantine`` tables and return both.

    A totals line without a plate, a date or valid numbers is quarantined with the reason. The
    rest of its report is unaffected.
    """
    totals = materialize(trips.extract_totals_lines(lines, CORRECTED_RULES))
    valid_trips = trips.filter_valid_trips(
        trips.build_typed_trips(totals, CORRECTED_RULES), CORRECTED_RULES
    )
    plate = col("reg_number").alias("plate")
    corrected_trips = valid_trips.select(
        "report_id", "line_no", plate, "trip_date", "mpal", "stops"
    )
    quarantined = trips.find_invalid_totals(totals, CORRECTED_RULES).withColumnRenamed(
        "reg_number", "plate"
    )
    with RunLog(lines.sparkSession, output).new_run(replaces_all=True) as run:
        return run.write_and_read("trips", corrected_trips), run.write_and_read(
            "quarantine", quarantined
        )
