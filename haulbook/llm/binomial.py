"""Exact confidence bounds for a binomial rate, as column expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    exp,
    factorial,
    greatest,
    lit,
    log,
    log1p,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from haulbook.llm.columns import let

_BISECTION_STEPS = 40


def clopper_pearson_upper_bound(
    events: Column, trials: Column, alpha: Column
) -> Column:
    """Return the one-sided Clopper-Pearson bound: the rate at which P(X <= events) is ``alpha``.

    ``alpha`` must be below 0.5. The bound is found by bisection and rounded up. It is 1 if every
    trial was an event, which includes the case of zero trials.
    """

    def make_interval(low: Column, high: Column) -> Column:
        return struct(low.alias("low"), high.alias("high"))

    def bisect_step(bounds: Column, _: Column) -> Column:
        midpoint = (bounds["low"] + bounds["high"]) / 2
        is_below_bound = _binomial_cdf(events, trials, midpoint) > alpha
        upper_half = make_interval(midpoint, bounds["high"])
        lower_half = make_interval(bounds["low"], midpoint)
        return when(is_below_bound, upper_half).otherwise(lower_half)

    steps = sequence(lit(1), lit(_BISECTION_STEPS))
    final_bounds = aggregate(
        steps, make_interval(try_divide(events, trials), lit(1.0)), bisect_step
    )
    return when(events < trials, final_bounds["high"]).otherwise(1.0)


def _binomial_cdf(k: Column, n: Column, rate: Column) -> Column:
    """Return the probability of at most ``k`` events, for a rate above ``k / n``.

    Terms are summed from ``k`` downwards. Beyond ten standard deviations they are negligible at
    double precision, so the sum is truncated and costs O(sqrt(k)).
    """
    log_binomial_coeff = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    largest_term = exp(log_binomial_coeff + k * log(rate) + (n - k) * log1p(-rate))
    min_index = greatest(lit(0), k - ceil(10 * sqrt(k)) - 40)

    def add_term(acc: Column, i: Column) -> Column:
        next_term = acc["term"] * i * (1 - rate) / ((n - i + 1) * rate)
        return struct((acc["sum"] + acc["term"]).alias("sum"), next_term.alias("term"))

    initial = struct(lit(0.0).alias("sum"), largest_term.alias("term"))
    return aggregate(sequence(k, min_index, lit(-1)), initial, add_term)["sum"]


def _log_factorial(n: Column) -> Column:
    def stirling_approximation(x: Column) -> Column:
        series = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5)
        return (x + 0.5) * log(x) - x + math.log(2 * math.pi) / 2 + series

    exact = log(factorial(n.cast("int")))
    return when(n <= 20, exact).otherwise(let(n.cast("double"), stirling_approximation))
