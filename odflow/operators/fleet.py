"""Vehicles in service and days of unusual demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.calendar import DEFAULT_YEARS, wall_clock_micros
from odflow.operators.cleaning import clean_trips

MINUTE, HOUR = 60_000_000, 3_600_000_000  # microseconds


def vehicles_in_service(trips: DataFrame, longest_hours: int = 12, years=DEFAULT_YEARS) -> DataFrame:
    """Per clock hour: hour_start, started, peak and busy_hours.

    A trip is underway from its pickup up to its dropoff, which no longer
    counts, so a vehicle that starts again at once is one vehicle.  ``peak`` is
    the most trips underway at any moment of the hour.  Longer trips than
    ``longest_hours`` are forgotten meters and left out.  ``trips`` should hold
    each trip once.

    Each trip is cut at full hours.  Within an hour the changes are added up
    minute by minute, so a busy hour is spread over sixty groups.
    """
    begun, ended = wall_clock_micros("tpep_pickup_datetime"), wall_clock_micros("tpep_dropoff_datetime")
    rides = (clean_trips(trips, years).select(begun.alias("begun"), ended.alias("ended"))
             .where(F.col("ended") - F.col("begun") <= longest_hours * HOUR))
    pieces = (rides.withColumn("hour", F.explode(F.sequence(F.floor(F.col("begun") / HOUR), F.floor((F.col("ended") - 1) / HOUR))))
              .withColumn("start", F.col("hour") * HOUR).withColumn("end", F.col("start") + HOUR))
    hours = pieces.groupBy("hour").agg(
        F.count_if(F.col("begun") >= F.col("start")).alias("started"), F.count_if(F.col("begun") < F.col("start")).alias("carried"),
        (F.sum(F.least("ended", "end") - F.greatest("begun", "start")) / HOUR).alias("busy_hours"))
    change = F.explode(F.array(F.struct(F.when(F.col("begun") >= F.col("start"), F.col("begun")).alias("at"), F.lit(1).alias("by")),
                               F.struct(F.when(F.col("ended") < F.col("end"), F.col("ended")).alias("at"), F.lit(-1).alias("by"))))
    changes = (pieces.select("hour", change.alias("change")).where("change.at is not null")
               .groupBy("hour", "change.at").agg(F.sum("change.by").alias("by")))
    minute = ["hour", F.floor(F.col("at") / MINUTE)]
    minutes = (changes.withColumn("underway", F.sum("by").over(Window.partitionBy(*minute).orderBy("at")))
               .groupBy("hour", minute[1].alias("minute")).agg(F.sum("by").alias("by"), F.max("underway").alias("most")))
    earlier = Window.partitionBy("hour").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    peaks = (minutes.withColumn("most", F.col("most") + F.coalesce(F.sum("by").over(earlier), F.lit(0)))
             .groupBy("hour").agg(F.max("most").alias("most")))
    return hours.join(peaks, "hour", "left").select(
        F.expr("timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, cast(hour as int), 0, 0)").alias("hour_start"), "started",
        (F.col("carried") + F.greatest(F.coalesce("most", F.lit(0)), F.lit(0))).alias("peak"), "busy_hours")


def unusual_days(cube: DataFrame, weeks: int = 4, threshold: float = 4) -> DataFrame:
    """Pickups per zone and date beside what the weeks around suggest.

    ``expected`` is the median of the same weekday in the ``weeks`` before and
    after, as far as the cube reaches; dates without trips count as zero.  A
    date is unusual if it is off by more than ``threshold`` times the square
    root of what is expected.  Dates without trips where some are expected have
    a row too.
    """
    daily = cube.groupBy("PULocationID", "trip_date").agg(F.sum("count").alias("trips"))
    span = cube.agg(F.min("trip_date").alias("first"), F.max("trip_date").alias("last"))
    steps = F.array(*(F.lit(7 * week) for week in range(-weeks, weeks + 1)))
    # Every date tells itself and the same weekdays around it how many trips it had.
    told = (daily.withColumn("step", F.explode(steps)).crossJoin(F.broadcast(span))  # one row
            .withColumn("trip_date", F.date_add("trip_date", F.col("step"))).where(F.col("trip_date").between(F.col("first"), F.col("last")))
            .groupBy("PULocationID", "trip_date", "first", "last")
            .agg(F.coalesce(F.sum(F.when(F.col("step") == 0, F.col("trips"))), F.lit(0)).alias("trips"),
                 F.collect_list(F.when(F.col("step") != 0, F.col("trips"))).alias("around")))
    within = F.size(F.filter(steps, lambda step: (step != 0) & F.date_add("trip_date", step).between(F.col("first"), F.col("last"))))
    ordered = F.sort_array(F.concat("around", F.array_repeat(F.lit(0).cast("long"), within - F.size("around"))))
    known = told.withColumn("n", within).withColumn("ordered", ordered)
    middle = (F.get("ordered", F.floor((F.col("n") - 1) / 2).cast("int")) + F.get("ordered", F.floor(F.col("n") / 2).cast("int"))) / 2
    return (known.select("PULocationID", "trip_date", "trips", F.when(F.col("n") > 0, middle).alias("expected"))
            .where((F.col("trips") > 0) | (F.col("expected") > 0))
            .withColumn("is_unusual", F.coalesce(
                F.abs(F.col("trips") - F.col("expected")) > threshold * F.sqrt(F.greatest("expected", F.lit(1.0))), F.lit(False))))
