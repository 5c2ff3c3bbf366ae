"""Exact cumulative distribution function (CDF) of the binomial distribution."""

import math


def binomial_cdf(successes: int, trials: int, p: float) -> float:
    """Return the probability of at most ``successes`` in ``trials``, for a success probability ``0 < p < 1``."""
    if successes < 0 or successes >= trials:
        return float(successes >= 0)
    if successes > trials * p:
        return 1 - binomial_cdf(trials - successes - 1, trials, 1 - p)
    log_coefficient = (
        math.lgamma(trials + 1)
        - math.lgamma(successes + 1)
        - math.lgamma(trials - successes + 1)
    )
    term = math.exp(
        log_coefficient
        + successes * math.log(p)
        + (trials - successes) * math.log1p(-p)
    )
    total = 0.0
    # Terms decrease monotonically below the mean, so stop once a term no longer changes the sum.
    while total + term > total:
        total += term
        term *= successes * (1 - p) / ((trials - successes + 1) * p)
        successes -= 1
    return total
