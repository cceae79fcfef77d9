"""Forecast of the items that each product category will sell on the days ahead."""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.plans.star import Star
from starloom.session import reliable_checkpoint, ship_by_value

#: Days after which a past day counts half.
HALF_LIFE = 120.0
#: Weight of the belief that trend, weekday and season make no difference; small categories stay close to it.
#: A category's growth in a year moves by about 0.5, a weekday or season by about 0.2.
PRIOR = np.array([0.0] + [1 / 0.5**2] + [1 / 0.2**2] * 9)


def _features(days: np.ndarray) -> np.ndarray:
    """Level, trend in years, weekday, and time of year; ``days`` count from the first day ahead."""
    weekday = (days[:, None] % 7 == np.arange(7)).astype(float)
    year = 2 * np.pi * days / 365.25
    return np.column_stack([np.ones(len(days)), days / 365.25, weekday, np.sin(year), np.cos(year)])


def fitted(days: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Coefficients of a Poisson regression of daily items, by Newton's method."""
    x, weight = _features(days), 0.5 ** (-days / HALF_LIFE)
    beta = np.zeros(x.shape[1])
    beta[0] = np.log(max((weight * items).sum() / weight.sum(), 1e-6))
    for _ in range(25):
        rate = np.exp(np.clip(x @ beta, -30, 30))
        slope = x.T @ (weight * (items - rate)) - PRIOR * beta
        bend = (x * (weight * rate)[:, None]).T @ x + np.diag(PRIOR + 1e-9)
        step = np.linalg.solve(bend, slope)
        beta += np.clip(step, -1, 1)
        if np.abs(step).max() < 1e-8:
            break
    return beta


def category_demand_forecast(star: Star, first_day: str = "2018-09-01", days: int = 30) -> DataFrame:
    """``category``, ``full_date`` and ``expected_items`` for ``days`` days from ``first_day`` on.

    Each category with sales before ``first_day`` has a model of its own, learned
    from these days alone: level, trend, weekday and time of year.  A NULL
    category is one of its own.  A group holds a row per day, not per sale.
    """
    ship_by_value(__name__)
    until = int(first_day.replace("-", ""))
    # Summed up by product before the lookup, so that a best-seller's rows don't meet in one task.
    sold = star.fact_sales.where(F.col("date_key") < until).groupBy("product_key", "date_key").agg(F.count(F.lit(1)).alias("items"))
    named = sold.join(star.dim_product.select("product_key", F.col("product_category_name_eng").alias("category")), "product_key")
    day = F.date_diff(F.to_date(F.col("date_key").cast("string"), "yyyyMMdd"), F.lit(first_day).cast("date"))
    daily = reliable_checkpoint(named.groupBy("category", day.alias("day")).agg(F.sum("items").alias("items")))  # read twice
    # Every category is judged by the same days, also those before its first sale of late.
    start = daily.agg(F.min("day")).first()[0]

    def ahead(rows: pd.DataFrame) -> pd.DataFrame:
        past = np.arange(start, 0)
        items = np.bincount(rows["day"] - start, rows["items"], len(past))
        coming = np.arange(days)
        expected = np.exp(np.clip(_features(coming) @ fitted(past.astype(float), items), -30, 30))
        dates = np.datetime64(first_day) + coming
        return pd.DataFrame({"category": rows["category"].iloc[0], "full_date": dates.astype(str), "expected_items": expected})

    return daily.groupBy("category").applyInPandas(ahead, "category string, full_date string, expected_items double")
