"""Predict a city's PM2.5 from the weather of the same hour, by least squares."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cityfeeds.functions import half_past_anchor, parse_slot_time, utc_day

INPUTS = ("temperature_2m", "relative_humidity_2m", "rain", "wind_speed_10m")
# Warmer readings are glitches of the sensor.
WARMEST = 57
_TERMS = ("one", *INPUTS)
_PRODUCTS = [(a, b) for k, a in enumerate(_TERMS) for b in _TERMS[k:]]
_SUMS = [*(f"{a}*{b}" for a, b in _PRODUCTS), *(f"{a}*y" for a in _TERMS), "y*y"]


def _normal_equations(row: pd.Series) -> tuple[np.ndarray, np.ndarray, float]:
    xx = np.zeros((len(_TERMS), len(_TERMS)))
    for a, b in _PRODUCTS:
        i, j = _TERMS.index(a), _TERMS.index(b)
        xx[i, j] = xx[j, i] = row[f"{a}*{b}"]
    return xx, np.array([row[f"{a}*y"] for a in _TERMS]), row["y*y"]


def _fit(cities: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row a city: solve for the training days, judge by the sums of the others."""
    for batch in cities:
        out = []
        for _, row in batch.iterrows():
            xx, xy, _ = _normal_equations(row.filter(like="train_").rename(lambda c: c.removeprefix("train_")))
            scale = np.sqrt(np.maximum(np.diag(xx), 1e-12))
            weights = np.linalg.pinv(xx / np.outer(scale, scale), rcond=1e-10, hermitian=True) @ (xy / scale) / scale
            tested, ty, yy = _normal_equations(row.filter(like="test_").rename(lambda c: c.removeprefix("test_")))
            n, mean = tested[0, 0], xy[0] / xx[0, 0] if xx[0, 0] else np.nan
            errors = (yy - 2 * weights @ ty + weights @ tested @ weights, yy - 2 * mean * ty[0] + n * mean * mean)
            rmse = [np.sqrt(max(e, 0) / n) if n and xx[0, 0] else None for e in errors]
            out.append([row["city"], int(xx[0, 0]), int(n), *(weights if xx[0, 0] else [None] * len(weights)), *rmse])
        yield pd.DataFrame(out, columns=range(3 + len(_TERMS) + 2))


def pm25_weather_model(weather: DataFrame, pollution: DataFrame, test_share: int = 5) -> DataFrame:
    """Per city, the weights of a linear model of PM2.5 and its error on days it hasn't seen.

    The rows to learn from are the hourly weather-pollution pairs in which PM2.5 and all of
    ``INPUTS`` are known and possible. One day in ``test_share``, by its number, is held out.
    Returns ``city``, ``train_pairs``, ``test_pairs``, ``intercept``, a weight per input,
    ``rmse`` on the held-out pairs, and ``rmse_of_mean``, that of always predicting the
    training mean. Weights are NULL without training pairs, errors also without held-out ones.

    Least squares needs only sums of products. Those over all pairs of an hour follow from
    each side's own sums, so the pairs are never built, and a city's data shrinks to one row.
    """
    known = weather.select("city", parse_slot_time("time").alias("hour"), F.lit(1.0).alias("one"), *[F.col(c).cast("double").alias(c) for c in INPUTS])
    known = known.where(F.pmod(F.unix_seconds("hour"), F.lit(3600)) == 1800).dropna().where(F.col("temperature_2m") <= WARMEST)
    by_hour = known.groupBy("city", "hour").agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in _PRODUCTS])
    y = F.col("pm2_5")
    samples = pollution.where(y.isNotNull() & ~F.isnan(y)).groupBy("city", half_past_anchor("timestamp").alias("hour")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(y).alias("y"), F.sum(y * y).alias("yy"))
    hours = by_hour.join(samples, ["city", "hour"])
    of_hour = {
        **{f"{a}*{b}": F.col(f"`{a}*{b}`") * F.col("n") for a, b in _PRODUCTS},
        **{f"{a}*y": F.col(f"`one*{a}`") * F.col("y") for a in _TERMS},
        "y*y": F.col("`one*one`") * F.col("yy"),
    }
    held_out = F.pmod(F.unix_date(utc_day("hour")), F.lit(test_share)) == 0
    sums = [
        F.sum(F.when(chosen, of_hour[s]).otherwise(0.0)).alias(f"{part}_{s}")
        for part, chosen in (("train", ~held_out), ("test", held_out)) for s in _SUMS
    ]
    weights = ", ".join(f"{c} double" for c in ("intercept", *INPUTS))
    return hours.groupBy("city").agg(*sums).mapInPandas(
        _fit, f"city string, train_pairs long, test_pairs long, {weights}, rmse double, rmse_of_mean double"
    )
