"""Colour coding for the trip-count check. Two trips per day is the expected count."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, when

# Colours for zero, one, two and more than two trips, and for a null or invalid count.
NO_TRIP_COLOR = "orange"
ONE_TRIP_COLOR = "red"
TWO_TRIPS_COLOR = "green"
MANY_TRIPS_COLOR = "blue"
NULL_COUNT_COLOR = "white"


def trip_count_color(n_trips: Column) -> Column:
    """Return the colour for a vehicle's daily trip count."""
    return (
        when(n_trips == 0, NO_TRIP_COLOR)
        .when(n_trips == 1, ONE_TRIP_COLOR)
        .when(n_trips == 2, TWO_TRIPS_COLOR)
        .when(n_trips > 2, MANY_TRIPS_COLOR)
        .otherwise(NULL_COUNT_COLOR)
    )


def background_style(color: Column) -> Column:
    """Format the colour as a CSS ``background-color`` declaration."""
    return concat(lit("background-color: "), color)
