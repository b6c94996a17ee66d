"""Exact binomial probabilities and confidence bounds, as column expressions."""

from math import log, pi

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_FACTORIAL_INPUT = 20
BISECTION_STEPS = 40


def upper_bound(successes: Column, trials: Column, alpha: float) -> Column:
    """Return the one-sided Clopper-Pearson upper bound at confidence level `1 - alpha`."""

    def bisect(interval: Column, _: Column) -> Column:
        mid = (interval[0] + interval[1]) / 2
        is_below_bound = lower_tail(successes, trials, mid) > alpha
        return F.when(is_below_bound, F.array(mid, interval[1])).otherwise(
            F.array(interval[0], mid)
        )

    steps = F.sequence(F.lit(1), F.lit(BISECTION_STEPS))
    bound = F.aggregate(steps, F.array(successes / trials, F.lit(1.0)), bisect)[1]
    return F.when(successes < trials, bound).otherwise(1.0)


def lower_tail(successes: Column, trials: Column, rate: Column) -> Column:
    """Return the binomial CDF, P(X <= successes), for `successes / trials <= rate < 1`.

    For k successes, the term m steps below the largest is scaled by at most exp(-m(m-1)/2k), so
    terms beyond 10 * sqrt(k) steps are negligible in double precision and are skipped.
    """
    failures = trials - successes
    log_max_term = (
        _log_factorial(trials)
        - _log_factorial(successes)
        - _log_factorial(failures)
        + successes * F.log(rate)
        + failures * F.log1p(-rate)
    )
    min_successes = F.greatest(F.lit(0), successes - F.ceil(10 * F.sqrt(successes)))
    relative_sum = F.aggregate(
        F.sequence(min_successes, successes),
        F.lit(0.0),
        lambda acc, k: 1 + acc * k * (1 - rate) / ((trials - k + 1) * rate),
    )
    return F.exp(log_max_term) * relative_sum


def _log_factorial(n: Column) -> Column:
    x = n.cast("double")
    stirling = (x + 0.5) * F.log(x) - x + log(2 * pi) / 2
    correction = 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - 1 / (1680 * x**7)
    return F.when(x <= MAX_FACTORIAL_INPUT, F.log(F.factorial(n))).otherwise(
        stirling + correction
    )
