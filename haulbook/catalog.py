"""Registry of queries by name. Each takes a session and an archive path and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from haulbook.jobs import queries as jobs
from haulbook.plans.audits import queries as audits
from haulbook.plans.deliveries import queries as deliveries
from haulbook.plans.fleet import queries as fleet
from haulbook.plans.matching import queries as matching
from haulbook.plans.models import queries as models
from haulbook.plans.reports import queries as reports
from haulbook.plans.statements import queries as statements
from haulbook.plans.statements import steps
from haulbook.sources import queries as sources

_QUERY_MODULES = (
    sources,
    steps,
    statements,
    reports,
    audits,
    fleet,
    deliveries,
    matching,
    models,
    jobs,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in _QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}
