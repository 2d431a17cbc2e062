"""The cluster-pair network and the flow-diagram views built on it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from odflow.functions.calendar import DAYPART_NAMES, daypart, six_hour_bin
from odflow.operators.flows import flows_for_method


def od_network(flows: DataFrame, method: str = "kmeans") -> DataFrame:
    """One row per cluster pair: trips per daypart (zero-filled) and their total.

    Only one clustering's flows are used so each trip counts once.  The four
    daypart columns are conditional sums, so all four always exist.
    """
    f = flows_for_method(flows, method)
    part = daypart("pickup_hour")
    aggs = [F.coalesce(F.sum(F.when(part == d, F.col("count"))), F.lit(0)).cast("long").alias(d)
            for d in DAYPART_NAMES]
    net = f.groupBy("pickup", "dropoff").agg(*aggs)
    total = sum((F.col(d) for d in DAYPART_NAMES[1:]), F.col(DAYPART_NAMES[0]))
    return net.withColumn("total_trips", total.cast("long")).select(
        F.col("pickup").cast("int"), F.col("dropoff").cast("int"), *DAYPART_NAMES, "total_trips")


def od_profile(flows: DataFrame, method: str = "kmeans") -> DataFrame:
    """Trips per cluster pair and six-hour bin, long form, no zero rows."""
    f = flows_for_method(flows, method)
    return (f.groupBy(F.col("pickup").cast("int").alias("pickup"),
                      F.col("dropoff").cast("int").alias("dropoff"),
                      six_hour_bin("pickup_hour").alias("hour_bin"))
            .agg(F.sum("count").cast("long").alias("trip_count")))


def top_daypart_edges(network: DataFrame, daypart_name: str = "morning", n: int = 50) -> DataFrame:
    """The n busiest edges in one daypart as (rank, pickup, dropoff, flow).

    Zero edges may be among them, but if the chosen edges carry no flow at
    all there are no rows.
    """
    if daypart_name not in DAYPART_NAMES:
        raise ValueError(f"daypart must be one of {DAYPART_NAMES}")
    order = [F.col("flow").desc(), F.col("pickup").asc(), F.col("dropoff").asc()]
    top = (network.select("pickup", "dropoff", F.col(daypart_name).cast("long").alias("flow"))
           .orderBy(*order).limit(n))
    w_all = Window.partitionBy(F.lit(0))
    ranked = (top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
              .withColumn("__total", F.sum("flow").over(w_all)))
    return ranked.where(F.col("__total") > 0).select("rank", "pickup", "dropoff", "flow")


def flow_graph_nodes(edges: DataFrame) -> DataFrame:
    """Number origin nodes, then destination nodes, by first appearance in edge rank."""
    origins = (edges.groupBy("pickup").agg(F.min("rank").alias("first_rank"))
               .select(F.lit(0).alias("kind"), "first_rank",
                       F.concat(F.lit("Origin "), F.col("pickup").cast("string")).alias("node")))
    dests = (edges.groupBy("dropoff").agg(F.min("rank").alias("first_rank"))
             .select(F.lit(1).alias("kind"), "first_rank",
                     F.concat(F.lit("Dest "), F.col("dropoff").cast("string")).alias("node")))
    w = Window.orderBy("kind", "first_rank")
    return (origins.unionByName(dests)
            .select((F.row_number().over(w) - 1).cast("int").alias("node_index"), "node"))


def flow_graph_links(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Edges as (rank, source node index, target node index, value)."""
    src = nodes.select(F.col("node").alias("__src"), F.col("node_index").alias("source"))
    dst = nodes.select(F.col("node").alias("__dst"), F.col("node_index").alias("target"))
    e = (edges.withColumn("__src", F.concat(F.lit("Origin "), F.col("pickup").cast("string")))
         .withColumn("__dst", F.concat(F.lit("Dest "), F.col("dropoff").cast("string"))))
    return (e.join(F.broadcast(src), "__src").join(F.broadcast(dst), "__dst")
            .select("rank", "source", "target", F.col("flow").cast("long").alias("value")))


def flow_graph_summary(edges: DataFrame) -> DataFrame:
    """Total flow, distinct origins and distinct destinations of the edges."""
    return edges.agg(
        F.coalesce(F.sum("flow"), F.lit(0)).cast("long").alias("total_flow"),
        F.count_distinct("pickup").cast("long").alias("origins"),
        F.count_distinct("dropoff").cast("long").alias("destinations"))
