"""Fuzzy matching of registration plates to detect typos."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    concat_ws,
    count,
    explode,
    floor,
    left,
    length,
    lit,
    sequence,
    struct,
    substr,
)

from haulbook.functions.digests import row_digest
from haulbook.functions.numbers import total
from haulbook.operators.graphs import with_components
from haulbook.operators.joins import join_dimension
from haulbook.workspace import materialize


def cluster_plate_typos(history: DataFrame) -> DataFrame:
    """Cluster each carrier's plates into components connected by single-character edits.

    ``main_plate`` is the suggested canonical spelling: the cluster's plate with the most trips.
    """
    plates = materialize(
        history.groupBy("carrier", "plate")
        .agg(count("*").alias("n_trips"), total("mpal").alias("mpal"))
        .withColumn("vehicle", concat_ws(" ", "plate", "carrier"))
    )
    clustered_plates = materialize(
        with_components(plates, "vehicle", _build_single_edit_edges(plates))
    )
    clusters = clustered_plates.groupBy("component").agg(
        F.min(struct(-col("n_trips"), "plate"))["plate"].alias("main_plate"),
        count("*").alias("n_plates"),
        total("mpal").alias("group_mpal"),
    )
    return join_dimension(clustered_plates, clusters, ["component"]).select(
        "carrier", "plate", "n_trips", "main_plate", "n_plates", "group_mpal"
    )


def _build_single_edit_edges(plates: DataFrame) -> DataFrame:
    """Build edges connecting plates at edit distance 1, without pairwise comparison.

    Such plates share a wildcard mask, formed by replacing one character with ``?`` or inserting
    a ``?``. The mask serves as a blocking key and matches at most 37 plates: one per letter and
    digit, plus the plate with no character at that position.
    """
    plate, position = col("plate"), col("place")
    prefix = left(plate, floor(position / 2))
    suffix = substr(plate, ceil(position / 2) + 1)
    masks = plates.withColumn("place", explode(sequence(lit(0), 2 * length(plate))))
    masks = masks.withColumn(
        "mask", row_digest("carrier", concat(prefix, lit("?"), suffix))
    )
    return masks.select("vehicle", F.min("vehicle").over(Window.partitionBy("mask")))
