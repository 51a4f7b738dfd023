"""The individual loads of each vehicle-day in statement order, one row per load.

Lists are never collected into arrays because they can be heavily skewed: when date lines are
missing, one vehicle-day can hold most of a report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from haulbook.operators.expansion import explode_range
from haulbook.operators.fill import RowOrder
from haulbook.operators.joins import join_dimension
from haulbook.operators.running import with_running_sums
from haulbook.plans.statements.trips import VEHICLE_DAY_KEY
from haulbook.sources.tables import LINE_ORDER


def assign_load_slots(
    trips: DataFrame, order: RowOrder = LINE_ORDER, max_list_length: int | None = None
) -> DataFrame:
    """Return each load with its 1-based ``slot`` in its list and the list's length, ``n_loads``.

    ``max_list_length`` is an optional hint that may avoid shuffles. It does not affect the result.
    """
    list_order = order.keyed_by(*order.keys, *VEHICLE_DAY_KEY)
    loads = trips.select(*list_order.keys, *order.position, "mpal")
    slots = with_running_sums(
        loads, list_order, {"slot": lit(1)}, {"n_loads": lit(1)}, max_list_length
    )
    return slots.select(*list_order.keys, "slot", "mpal", "n_loads")


def assign_padded_load_slots(
    trips: DataFrame, order: RowOrder = LINE_ORDER
) -> DataFrame:
    """Like `assign_load_slots`, but pad each list with null loads to match its report's longest."""
    lengths = trips.groupBy(*order.keys, *VEHICLE_DAY_KEY).agg(
        count("*").alias("n_loads")
    )
    max_lengths = lengths.groupBy(*order.keys).agg(F.max("n_loads").alias("longest"))
    padding = explode_range(
        join_dimension(lengths, max_lengths, order.keys),
        col("n_loads") + 1,
        col("longest"),
        "slot",
    )
    return assign_load_slots(trips, order).unionByName(
        padding.drop("longest"), allowMissingColumns=True
    )
