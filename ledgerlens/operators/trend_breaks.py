"""Months at which the straight-line trend of revenue or expense changes.

A business has at most one row per month, so a business's history is a small series.
Dynamic programming over it finds the segments whose own trend lines fit best, at a price
per cut that keeps noise from being cut up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.forecasting import month_index
from ledgerlens.tasks import ship_with_tasks

LEAST_MONTHS = 3
PRICE = 3.0
EQUAL = 1e-12
SEGMENTS = "business_id bigint, series string, segment int, first_month date, last_month date, months int, slope double"


def line_errors(t: np.ndarray, y: np.ndarray) -> np.ndarray:
    """errors[i, j]: squared distance of the points i to j - 1 from their least-squares line."""
    t, y = t - t.mean(), y - y.mean()
    sums = [np.concatenate([[0.0], np.cumsum(v)]) for v in (np.ones_like(t), t, y, t * t, t * y, y * y)]
    n, st, sy, stt, sty, syy = [s[None, :] - s[:, None] for s in sums]
    with np.errstate(divide="ignore", invalid="ignore"):
        across, along = stt - st * st / n, sty - st * sy / n
        return np.maximum(syy - sy * sy / n - np.where(across > 0, along * along / across, 0.0), 0.0)


def best_cuts(t: np.ndarray, y: np.ndarray) -> list[int]:
    """Where new segments begin; the cheapest cutting, then the fewest cuts, then the earliest."""
    n = len(t)
    if n < 2 * LEAST_MONTHS:
        return []
    errors, slack = line_errors(t, y), EQUAL * float(y @ y)
    price = PRICE * np.log(n) * errors[0, n] / (n - 2)
    # least[k][i]: the error of the points from i on in k + 1 segments; begins[k][i]: where the second one begins.
    least, begins = [np.where(n - np.arange(n + 1) >= LEAST_MONTHS, errors[:, n], np.inf)], [None]
    for _ in range(n // LEAST_MONTHS - 1):
        now, begin = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=int)
        for i in range(n - 2 * LEAST_MONTHS + 1):
            costs = errors[i, i + LEAST_MONTHS:] + least[-1][i + LEAST_MONTHS:]
            now[i] = costs.min()
            if np.isfinite(now[i]):
                begin[i] = i + LEAST_MONTHS + int(np.argmax(costs <= now[i] + slack))
        least.append(now)
        begins.append(begin)
    totals = np.array([costs[0] + k * price for k, costs in enumerate(least)])
    k, at, cuts = int(np.argmax(totals <= totals.min() + slack)), 0, []
    for begin in reversed(begins[1:k + 1]):
        at = int(begin[at])
        cuts.append(at)
    return cuts


def _segments(history: pd.DataFrame) -> pd.DataFrame:
    history, found = history.sort_values("t"), []
    t, months = history["t"].to_numpy(float), history["month"].to_numpy()
    for series in ("revenue", "expense"):
        y = history[series].to_numpy(float)
        edges = [0, *best_cuts(t, y), len(t)]
        for number, (a, b) in enumerate(zip(edges, edges[1:]), 1):
            x = t[a:b] - t[a:b].mean()
            found.append((history["business_id"].iloc[0], series, number, months[a], months[b - 1], b - a,
                          float(x @ (y[a:b] - y[a:b].mean()) / (x @ x))))
    return pd.DataFrame(found, columns=[c.split()[0] for c in SEGMENTS.split(", ")])


def trend_breaks(history: DataFrame) -> DataFrame:
    """One row per stretch of months with a trend of its own, for revenue and for expense."""
    rows = month_index(history).select("business_id", "month", "t", F.col("revenue").cast("double"), F.col("expense").cast("double"))
    return rows.groupBy("business_id").applyInPandas(_segments, SEGMENTS)


ship_with_tasks(__name__)
