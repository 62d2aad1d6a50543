"""Forecasting hourly figures from their history.

A figure is taken as a day's level times the hour's usual part in it, on a logarithmic
scale, as bursts of traffic multiply rather than add.  Both are smoothed with weights that
fall with age.  How fast they fall is chosen by forecasting the latest days from the ones
before them.  All input is one row per hour, however large the log is.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skein.session import checkpoint_root

#: Weights of a day relative to the day after it, to choose from.
DECAYS = (0.5, 0.7, 0.85, 1.0)
#: Latest days forecast from earlier ones to choose the decay.
TRIED_DAYS = 3
#: An hour's own history counts as so many days of the whole day's level.
_SHRINK = 2.0


def _expected(history: DataFrame, days: Sequence[int]) -> DataFrame:
    """``figure, day, hour_of_day, decay, expected, spread``: forecasts of ``days``, each from the days before it."""
    before = history.select(
        "*", F.explode(F.array(*map(F.lit, days))).alias("of"), F.explode(F.array(*map(F.lit, DECAYS))).alias("decay")
    ).filter(F.col("day") < F.col("of"))
    weight = F.pow("decay", F.col("of") - F.col("day") - 1)
    hourly = before.groupBy("figure", "of", "decay", "hour_of_day").agg(
        F.sum(weight).alias("w"), F.sum(weight * F.col("log")).alias("wx"), F.sum(weight * F.pow("log", F.lit(2))).alias("wxx")
    )
    whole = Window.partitionBy("figure", "of", "decay")
    level = F.sum("wx").over(whole) / F.sum("w").over(whole)
    variance = F.sum("wxx").over(whole) / F.sum("w").over(whole) - level * level
    return hourly.select(
        "figure",
        F.col("of").alias("day"),
        "hour_of_day",
        "decay",
        ((F.col("wx") + _SHRINK * level) / (F.col("w") + _SHRINK)).alias("expected"),
        F.sqrt(F.greatest(variance, F.lit(0.0))).alias("spread"),
    )


def load_forecast(hourly: DataFrame, figures: Sequence[str]) -> DataFrame:
    """``hour`` and, for each of ``figures``, a forecast and its likely range, for 24 hours.

    ``hourly`` has one row per hour with any traffic; a missing hour counts as one without.
    The forecast is for the UTC day after the last one, under the figures' own names; two
    of three hours should lie between ``<figure>_low`` and ``<figure>_high``.  Without any
    history there is no forecast.
    """
    checkpoint_root(hourly.sparkSession)
    number = F.unix_seconds("hour") / 3600
    known = hourly.select(number.cast("long").alias("number"), *figures)
    first, last = known.agg(F.min("number"), F.max("number")).first()
    first_day, last_day = ((first or 0) // 24, (last or 0) // 24)
    hours = hourly.sparkSession.range(first_day * 24, (last_day + 1) * 24 if first is not None else first_day * 24)
    value = lambda f: F.log1p(F.greatest(F.coalesce(F.col(f), F.lit(0)), F.lit(0)).cast("double"))
    history = (
        hours.withColumnRenamed("id", "number")
        .join(known, "number", "left")
        .select("number", F.inline(F.array(*[F.struct(F.lit(f).alias("figure"), value(f).alias("log")) for f in figures])))
        .select("figure", F.floor(F.col("number") / 24).alias("day"), F.pmod("number", F.lit(24)).alias("hour_of_day"), "log")
        .checkpoint(eager=True)
    )

    tried = _expected(history, range(last_day - TRIED_DAYS + 1, last_day + 1)).join(history, ["figure", "day", "hour_of_day"])
    errors = tried.groupBy("figure", "decay").agg(F.avg(F.abs(F.col("expected") - F.col("log"))).alias("error"))
    chosen = errors.groupBy("figure").agg(F.min_by("decay", F.struct("error", -F.col("decay"))).alias("chosen"))
    # With a single day of history nothing could be tried, and all days count alike.
    picked = (
        _expected(history, [last_day + 1])
        .join(chosen, "figure", "left")
        .filter(F.col("decay") == F.coalesce("chosen", F.lit(1.0)))
    )

    def of(figure: str, log: Column, name: str) -> Column:
        return F.max(F.when(F.col("figure") == figure, F.greatest(F.expm1(log), F.lit(0.0)))).alias(name)

    expected, spread = F.col("expected"), F.col("spread")
    ranges = (("", expected), ("_low", expected - spread), ("_high", expected + spread))
    hour = F.timestamp_seconds((F.col("day") * 24 + F.col("hour_of_day")) * 3600)
    return picked.groupBy(hour.alias("hour")).agg(*[of(f, log, f + end) for f in figures for end, log in ranges])
