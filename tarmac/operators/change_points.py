"""Months in which the arrival delays of a carrier or an origin airport changed for good.

Flights are reduced to a count and two sums for each month. Each series of months is then cut by dynamic programming
into the periods that fit best; a series has as many rows as it has months, so that each fits into one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.functions import flight_date, trim_key

PERIODS = "factor string, code string, first_month date, last_month date, flights long, mean_delay double, change double"


def best_starts(n: np.ndarray, total: np.ndarray, squares: np.ndarray) -> list[int]:
    """Positions where the periods of a series start, from each month's flights, minutes and squared minutes.

    Least is the squared distance of all flights from their period's mean, plus for each period 2 ln(months) times the
    variance of the whole series. Of equal cuts the one with fewer periods is taken, then the one with earlier starts.
    """
    months = len(n)
    n, total, squares = (np.concatenate(([0.0], np.cumsum(x))) for x in (n, total, squares))
    price = 2 * np.log(months) * (squares[-1] - total[-1] ** 2 / n[-1]) / n[-1]
    rounding = 1e-11 * (squares[-1] + 1)
    costs = np.zeros(months + 1)
    starts: list[list[int]] = [[] for _ in range(months + 1)]
    for first in range(months - 1, -1, -1):
        minutes = total[first + 1 :] - total[first]
        cost = squares[first + 1 :] - squares[first] - minutes**2 / (n[first + 1 :] - n[first]) + price + costs[first + 1 :]
        equal = np.flatnonzero(cost <= cost.min() + rounding) + first + 1
        starts[first] = [first] + min((starts[after] for after in equal), key=lambda s: (len(s), s))
        costs[first] = cost.min()
    return starts[0]


def _periods(series: pd.DataFrame) -> pd.DataFrame:
    series = series.sort_values("at", ignore_index=True)
    starts = best_starts(*(series[c].to_numpy(dtype=float) for c in ("n", "minutes", "squares")))
    period = np.searchsorted(starts, np.arange(len(series)), side="right")
    found = series.groupby(period).agg(
        factor=("factor", "first"), code=("code", "first"), first_month=("at", "first"), last_month=("at", "last"), flights=("n", "sum"), minutes=("minutes", "sum")
    )
    found["mean_delay"] = found["minutes"] / found["flights"]
    found["change"] = found["mean_delay"].diff()
    return found.drop(columns="minutes")


def delay_change_points(current: DataFrame) -> DataFrame:
    """``(factor, code, first_month, last_month, flights, mean_delay, change)``: a row for each period of each series.

    Pass one record per flight. There is a series for every carrier and every origin airport, over the months in which
    it has flights with an arrival delay. ``change`` is the difference to the period before, null for the first.
    """
    flights = current.where("arr_delay is not null and month between 1 and 12")
    series = F.array(
        F.struct(F.lit("carrier").alias("factor"), trim_key("op_unique_carrier").alias("code")),
        F.struct(F.lit("airport").alias("factor"), F.col("origin_airport_id").cast("string").alias("code")),
    )
    timed = flights.select(flight_date("year", "month", F.lit(1)).alias("at"), "arr_delay", F.inline(series))
    monthly = timed.groupBy("factor", "code", "at").agg(
        F.count("*").alias("n"), F.sum("arr_delay").alias("minutes"), F.sum(F.col("arr_delay") ** 2).alias("squares")
    )
    return monthly.groupBy("factor", "code").applyInPandas(_periods, PERIODS)
