"""Whether a kind of word becomes more or less frequent, by a count model.

A song's uses follow a negative-binomial distribution with mean
m = words * exp(a + b * year) and variance m + d * m^2. Long and short songs
then count by their length, and a few songs full of such words don't make a
trend. The likelihood is maximized by Newton steps; each is one aggregation over
the counted songs, so only ten sums a step reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MAX_STEPS = 100


@dataclass(frozen=True)
class RateTrend:
    """The fitted model. `b` is the yearly change of the log rate, `d` the
    dispersion (0: the songs vary no more than by chance)."""

    a: float
    b: float
    b_error: float
    d: float


def _sums(counted: DataFrame, middle: float, at: np.ndarray, d: float | None) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood, slope and curvature for (a, b) and, if d is given, log d."""
    x, y, n = F.col("release_year") - F.lit(middle), F.col("uses"), F.col("songs")
    log_mean = F.ln("words") + float(at[0]) + float(at[1]) * x
    m = F.exp(log_mean)
    if d is None:
        terms = {"value": y * log_mean - m, "slope": y - m, "bend": -m}
    else:
        # The sum over 0 to uses - 1 stands for the ratio of gamma functions.
        per_use = lambda f: F.when(y > 0, F.aggregate(F.sequence(F.lit(0), y.cast("int") - 1), F.lit(0.0), lambda total, j: total + f(j))).otherwise(0.0)
        grown, log_grown = 1 + d * m, F.log1p(d * m)
        slope_d = per_use(lambda j: j / (1 + d * j)) + log_grown / d**2 - (y + 1 / d) * m / grown
        bend_d = -per_use(lambda j: j * j / ((1 + d * j) * (1 + d * j))) - 2 * log_grown / d**3 + 2 * m / (d**2 * grown) + (y + 1 / d) * m * m / (grown * grown)
        terms = {
            "value": per_use(lambda j: F.log1p(d * j)) + y * log_mean - (y + 1 / d) * log_grown,
            "slope": (y - m) / grown, "bend": -m * (1 + d * y) / (grown * grown),
            "slope_d": d * slope_d, "bend_d": d**2 * bend_d + d * slope_d, "both": -d * m * (y - m) / (grown * grown),
        }
    rows = counted.select(n.alias("n"), x.alias("x"), *(value.alias(name) for name, value in terms.items()))
    total = lambda expression: F.coalesce(F.sum(F.expr(f"n * {expression}")), F.lit(0.0))
    wanted = ["value", "slope", "slope * x", "bend", "bend * x", "bend * x * x"]
    if d is not None:
        wanted += ["slope_d", "bend_d", "both", "both * x"]
    s = list(rows.agg(*(total(w).alias(f"s{i}") for i, w in enumerate(wanted))).first())
    slope, bend = np.array(s[1:3]), np.array([[s[3], s[4]], [s[4], s[5]]])
    if d is not None:
        slope = np.append(slope, s[6])
        bend = np.block([[bend, np.array([[s[8]], [s[9]]])], [np.array([[s[8], s[9], s[7]]])]])
    return s[0], slope, bend


def _climb(counted: DataFrame, middle: float, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximum from `at` (a, b and perhaps log d) and the curvature there."""
    look = lambda p: _sums(counted, middle, p, float(np.exp(p[2])) if len(p) > 2 else None)
    value, slope, bend = look(at)
    for _ in range(_MAX_STEPS):
        size, axes = np.linalg.eigh(-bend)
        step = axes @ (axes.T @ slope / np.maximum(np.abs(size), 1e-12))  # uphill even where the surface bends up
        step /= max(1.0, np.abs(step[[0, -1]]).max() / 2)
        while True:
            there = look(at + step)
            if there[0] >= value - 1e-10 * abs(value) or np.abs(step).max() < 1e-12:
                break
            step = step / 2
        at, (value, slope, bend) = at + step, there
        if np.abs(step[:2]).max() < 1e-10 and np.abs(step).max() < 1e-6:
            break
    return at, bend


def fit_rate_trend(counted: DataFrame) -> RateTrend | None:
    """Fit the model to songs counted by (release_year, words, uses, songs).

    None if no finite and unique a and b fit best: without any use, and where
    all uses fall into one year that has no songs before it or none after it."""
    used = F.col("uses") > 0
    r = counted.where("words > 0").agg(
        F.min("release_year").alias("first"), F.max("release_year").alias("last"), F.min(F.when(used, F.col("release_year"))).alias("first_used"),
        F.max(F.when(used, F.col("release_year"))).alias("last_used"), F.sum(F.col("uses") * F.col("songs")).alias("uses"),
        F.sum(F.col("words") * F.col("songs")).alias("words")).first()
    if r["first_used"] is None or (r["first_used"] == r["last_used"] and not r["first"] < r["first_used"] < r["last"]):
        return None
    counted, middle = counted.where("words > 0"), (r["first"] + r["last"]) / 2
    at, bend = _climb(counted, middle, np.array([np.log(r["uses"] / r["words"]), 0.0]))
    m = F.col("words") * F.exp(float(at[0]) + float(at[1]) * (F.col("release_year") - F.lit(middle)))
    extra, square = counted.agg(F.sum(F.col("songs") * ((F.col("uses") - m) ** 2 - F.col("uses"))), F.sum(F.col("songs") * m * m)).first()
    d = 0.0
    if extra > 1e-9 * square:
        at, bend = _climb(counted, middle, np.append(at, np.log(extra / square)))
        d = float(np.exp(at[2]))
    error = float(np.sqrt(np.linalg.inv(-bend)[1, 1]))
    return RateTrend(float(at[0] - at[1] * middle), float(at[1]), error, d)


def yearly_rates(counted: DataFrame, trend: RateTrend | None) -> DataFrame:
    """Songs, words, uses and uses per 1,000 words of each year, as counted and
    as the model has them."""
    total = lambda value: F.sum(value * F.col("songs")).cast("bigint")
    years = counted.groupBy("release_year").agg(
        F.sum("songs").alias("songs"), total(F.col("words")).alias("words"), total(F.col("uses")).alias("uses"))
    fitted = F.lit(None).cast("double") if trend is None else 1000 * F.exp(F.lit(trend.a) + F.lit(trend.b) * F.col("release_year"))
    return years.withColumns({"rate": F.try_divide(1000 * F.col("uses"), "words"), "fitted_rate": fitted})
