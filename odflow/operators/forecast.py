"""Hourly pickups per zone for the coming weeks, from sums over the past ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from odflow.functions.calendar import weekday_index

# How much the same weekday counts against all days of the week.
WEEKDAY_SHARE = 0.5


def demand_forecast(cube: DataFrame, first_day: dt.date, days: int = 28, weeks: int = 16) -> DataFrame:
    """Expected and actual pickups: PULocationID, trip_date, pickup_hour, actual, predicted.

    One row per zone with a pickup before ``first_day``, each of the ``days``
    from then on and every hour.  The forecast is the mean of the same hour
    over the last ``weeks`` weeks: half of it from the same weekday, half from
    all days, which steadies zones with few trips.  Only trips before
    ``first_day`` bear on it.
    """
    start = F.lit(first_day)
    past = cube.where(F.col("trip_date") < start)
    known = (past.agg((F.datediff(start, F.min("trip_date")) / 7).alias("weeks"))
             .select(F.greatest(F.least("weeks", F.lit(float(weeks))), F.lit(1.0)).alias("weeks")))
    recent = past.where(F.col("trip_date") >= F.date_sub(start, 7 * weeks))
    key, hour = ["PULocationID", "weekday", "pickup_hour"], ["PULocationID", "pickup_hour"]
    same_day = recent.groupBy("PULocationID", weekday_index("trip_date").alias("weekday"), "pickup_hour").agg(F.sum("count").alias("same_day"))
    all_days = same_day.groupBy(*hour).agg((F.sum("same_day") / 7).alias("all_days"))
    grid = (past.select("PULocationID").distinct().withColumn("trip_date", F.explode(F.sequence(start, F.date_add(start, days - 1))))
            .withColumn("pickup_hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).withColumn("weekday", weekday_index("trip_date")))
    ahead = cube.where(F.col("trip_date").between(start, F.date_add(start, days - 1)))
    actual = ahead.groupBy("PULocationID", "trip_date", "pickup_hour").agg(F.sum("count").alias("actual"))
    mean = (WEEKDAY_SHARE * F.coalesce("same_day", F.lit(0)) + (1 - WEEKDAY_SHARE) * F.coalesce("all_days", F.lit(0.0))) / F.col("weeks")
    return (grid.join(same_day, key, "left").join(all_days, hour, "left").join(actual, ["PULocationID", "trip_date", "pickup_hour"], "left")
            .crossJoin(F.broadcast(known))  # one row
            .select("PULocationID", "trip_date", "pickup_hour", F.coalesce("actual", F.lit(0)).alias("actual"), mean.alias("predicted")))
