"""Lasting changes of weekly request volume, as opposed to seasons and noise."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.operators.reporting import RequestTotals

# Shortest period between two shifts in weeks: a full year, so that no season counts as one.
SHORTEST = 52
PENALTY = 3.0


def periods(weekly: np.ndarray, shortest: int = SHORTEST, penalty: float = PENALTY) -> list[int]:
    """Starts of the periods into which ``weekly`` is best cut.

    The best cut has the least squared deviation from the periods' means plus a
    price for every further period.  The price follows the noise from week to week, which
    a lasting shift hardly affects.  Every end of a period is decided once, from the
    best cuts before it.
    """
    n = len(weekly)
    if n < 2 * shortest:
        return [0]
    price = penalty * math.log(n) * float(np.sum(np.diff(weekly) ** 2)) / (2 * (n - 1))
    total, squares = np.concatenate([[0], np.cumsum(weekly)]), np.concatenate([[0], np.cumsum(weekly**2)])

    def deviation(start: int, stop: int) -> float:
        return float(squares[stop] - squares[start] - (total[stop] - total[start]) ** 2 / (stop - start))

    tie = 1e-9 * (1 + float(squares[n]))
    best: dict[int, tuple[float, list[int]]] = {}  # by end: cost and starts
    for stop in range(shortest, n + 1):
        chosen = (deviation(0, stop), [0])
        for start in range(shortest, stop - shortest + 1):
            cost, starts = best[start]
            cost += deviation(start, stop) + price
            ahead = chosen[0] - cost
            if ahead > tie or (abs(ahead) <= tie and (len(starts) + 1, [*starts, start]) < (len(chosen[1]), chosen[1])):
                chosen = (cost, [*starts, start])
        best[stop] = chosen
    return best[n][1]


def lasting_volume_shifts(totals: RequestTotals) -> DataFrame:
    """Periods of steady weekly volume per region, each with its mean and the change from the one before.

    All regions share the weeks from the first to the last dated request; a week
    without requests counts 0.  One row per region for a steady series.
    """
    week = F.date_trunc("week", "CreatedDateOnly").cast("date").alias("week")
    counted = totals.wide.where("CreatedDateOnly is not null").groupBy(F.col("Region").alias("region"), week).agg(F.sum("RequestCount").alias("requests"))
    ends = F.broadcast(counted.agg(F.min("week").alias("first"), F.max("week").alias("last")))

    def cut(weeks: pd.DataFrame) -> pd.DataFrame:
        # One row per week of a region.
        first, last = pd.Timestamp(weeks["first"].iloc[0]), pd.Timestamp(weeks["last"].iloc[0])
        series = np.zeros((last - first).days // 7 + 1)
        series[(pd.to_datetime(weeks["week"]) - first).dt.days // 7] = weeks["requests"]
        starts = periods(series)
        lengths = np.diff([*starts, len(series)])
        means = np.add.reduceat(series, starts) / lengths
        change = [None, *np.diff(means)]
        days = [(first + pd.Timedelta(weeks=s)).date() for s in starts]
        return pd.DataFrame({"region": weeks["region"].iloc[0], "period_start": days, "weeks": lengths.astype("int32"), "mean_requests": means, "change": pd.array(change, "Float64")})

    return counted.join(ends).groupBy("region").applyInPandas(cut, "region string, period_start date, weeks int, mean_requests double, change double")
