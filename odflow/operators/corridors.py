"""Variable corridors: hub-to-zone routes whose demand swings across the day.

A corridor is (cluster_id, DOLocationID).  Its volume in each of the seven
time periods comes from the hub routes; the swing statistics are the peak,
the smallest non-zero volume, their ratio and the number of active periods.

By default the smallest volume is only defined when the corridor has trips in
every period that occurs anywhere in the routes -- one idle period voids the
ratio and the corridor fails the filter.  ``require_all_periods=False`` skips
idle periods instead, which is what the threshold of two active periods
suggests was meant.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.calendar import TIME_PERIOD_NAMES
from odflow.session import broadcast_checked

CORRIDOR_KEY = ("cluster_id", "DOLocationID")
STAT_COLUMNS = ("max_volume", "min_nonzero_volume", "volume_ratio", "periods_with_flow")


def corridor_matrix(routes: DataFrame, periods: Sequence[str] = TIME_PERIOD_NAMES) -> DataFrame:
    """One row per corridor with a zero-filled volume column per period.

    Written as conditional sums over a fixed period list rather than a pivot,
    so the columns never depend on the data and no extra job discovers them.
    """
    aggs = [F.coalesce(F.sum(F.when(F.col("time_period") == p, F.col("num_trips"))),
                       F.lit(0)).cast("long").alias(p) for p in periods]
    return routes.groupBy(*CORRIDOR_KEY).agg(*aggs)


def corridor_stats(routes: DataFrame, require_all_periods: bool = True,
                   periods: Sequence[str] = TIME_PERIOD_NAMES) -> DataFrame:
    """The corridor matrix plus peak, smallest non-zero volume, ratio and active periods."""
    m = corridor_matrix(routes, periods)
    cols = [F.col(p) for p in periods]
    active = sum((F.when(c > 0, 1).otherwise(0) for c in cols), F.lit(0))
    smallest = F.least(*[F.when(c > 0, c) for c in cols])
    m = m.withColumn("max_volume", F.greatest(*cols).cast("long")) \
         .withColumn("periods_with_flow", active.cast("int"))
    if require_all_periods:
        # Periods that occur anywhere in the routes, as a scalar subquery:
        # Spark computes the one value in its own small job and inlines it.
        present = (routes.where(F.col("time_period").isin(list(periods)))
                   .agg(F.count_distinct("time_period")).scalar())
        smallest = F.when(F.col("periods_with_flow") == present, smallest)
    m = m.withColumn("min_nonzero_volume", smallest.cast("long"))
    m = m.withColumn("volume_ratio",
                     F.try_divide(F.col("max_volume").cast("double"),
                                  F.col("min_nonzero_volume").cast("double")))
    return m.select(*CORRIDOR_KEY, *periods, *STAT_COLUMNS)


def variable_corridors(stats: DataFrame, min_periods: int = 2, min_ratio: float = 3.0,
                       min_peak: int = 5000) -> DataFrame:
    """Corridors meeting all three inclusive thresholds; a null ratio fails."""
    return stats.where(
        (F.col("periods_with_flow") >= min_periods)
        & F.coalesce(F.col("volume_ratio") >= min_ratio, F.lit(False))
        & (F.col("max_volume") >= min_peak))


# The peak threshold as a share of all trips in the routes: 5000 trips of a
# history of about 100 million, so a sample or a longer history keeps the
# same notion of a heavy corridor.
DEFAULT_PEAK_SHARE = 5e-5


def variable_corridors_by_share(stats: DataFrame, min_periods: int = 2, min_ratio: float = 3.0,
                                peak_share: float = DEFAULT_PEAK_SHARE) -> DataFrame:
    """The corridor filter with the peak threshold scaled to the data size.

    The threshold is ceil(peak_share x all trips of the corridors), computed
    as a scalar subquery over the corridor table (one row per hub and
    destination) and kept as ``peak_threshold``; the other two thresholds are
    those of ``variable_corridors``.
    """
    if not 0 <= peak_share <= 1:
        raise ValueError("peak_share must lie in 0..1")
    periods = [c for c in stats.columns if c in TIME_PERIOD_NAMES]
    total = stats.agg(F.sum(sum((F.col(p) for p in periods), F.lit(0)))).scalar()
    threshold = F.ceil(total.cast("double") * F.lit(float(peak_share))).cast("long")
    kept = stats.withColumn("peak_threshold", threshold)
    return (kept.where((F.col("periods_with_flow") >= min_periods)
                       & F.coalesce(F.col("volume_ratio") >= min_ratio, F.lit(False))
                       & (F.col("max_volume") >= F.col("peak_threshold")))
            .select(*CORRIDOR_KEY, *periods, *STAT_COLUMNS, "peak_threshold"))


def attach_hub_centers(routes: DataFrame, centers: DataFrame) -> DataFrame:
    """Routes with their hub's centre; num_trips becomes total_trips."""
    c = broadcast_checked(centers.select("time_period", "cluster_id", "center_lat", "center_lon")
                          .dropDuplicates(["time_period", "cluster_id"]))
    return (routes.join(c, ["time_period", "cluster_id"], "left")
            .withColumnRenamed("num_trips", "total_trips")
            .withColumn("origin_cluster", F.col("cluster_id")))


def ranked_routes(routes: DataFrame, centers: DataFrame, min_trips: int = 5000) -> DataFrame:
    """Dense rank of every route by trips within its period; keep the heavy ones.

    Filtering before the window is safe: removing lighter routes never changes
    the dense rank of a heavier one, and the window then sees few rows.
    """
    heavy = routes.where(F.col("num_trips") >= min_trips)
    w = Window.partitionBy("time_period").orderBy(F.col("total_trips").desc())
    return (attach_hub_centers(heavy, centers)
            .withColumn("rank", F.dense_rank().over(w).cast("int"))
            .select("time_period", "cluster_id", "DOLocationID", "total_trips",
                    "center_lat", "center_lon", "origin_cluster", "rank"))


def top_corridors(corridors: DataFrame, n: int = 20) -> DataFrame:
    """The n corridors with the highest ratio, ties by hub then destination."""
    order = [F.col("volume_ratio").desc(), F.col("cluster_id").asc(), F.col("DOLocationID").asc()]
    top = corridors.orderBy(*order).limit(n)
    return (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
            .select("rank", *CORRIDOR_KEY, *STAT_COLUMNS))


def _one_corridor(corridors: DataFrame, hub, dest) -> DataFrame:
    """The rows of one corridor: ``hub``/``dest`` as numbers, or ``hub`` as a
    one-row key table (cluster_id, DOLocationID) and ``dest`` None."""
    if isinstance(hub, DataFrame):
        return corridors.join(hub.select(*CORRIDOR_KEY), list(CORRIDOR_KEY))
    return corridors.where((F.col("cluster_id") == hub) & (F.col("DOLocationID") == dest))


def top_corridor_key(corridors: DataFrame) -> DataFrame:
    """The key of the corridor with the highest ratio (ties by hub, destination)."""
    return top_corridors(corridors, n=1).select(*CORRIDOR_KEY)


def corridor_detail(corridors: DataFrame, hub, dest=None) -> DataFrame:
    """One corridor's keys and four statistics (no row if absent)."""
    return _one_corridor(corridors, hub, dest).select(*CORRIDOR_KEY, *STAT_COLUMNS)


def corridor_profile(corridors: DataFrame, hub, dest=None,
                     periods: Sequence[str] = TIME_PERIOD_NAMES) -> DataFrame:
    """One corridor's volume per period, largest first (ties by period name)."""
    one = _one_corridor(corridors, hub, dest)
    long = one.unpivot(list(CORRIDOR_KEY), list(periods), "time_period", "volume")
    w = Window.partitionBy(*CORRIDOR_KEY).orderBy(F.col("volume").desc(), F.col("time_period").asc())
    return long.select(F.row_number().over(w).cast("int").alias("position"),
                       "time_period", F.col("volume").cast("long").alias("volume"))
