"""Origin-destination mobility analytics on Spark.

The package turns raw taxi trip records into zone-to-zone demand tables,
groups zones into clusters and time-of-day hubs, and finds corridors whose
demand swings sharply across the day.  Every operator is a plain function from
DataFrames to DataFrames, so steps chain with ``DataFrame.transform`` and
Catalyst plans the whole chain at once.

Layout:

* ``odflow.sources``   -- readers and writers for trips, zones and stage tables
* ``odflow.functions`` -- column expressions: calendar bins, map projections
* ``odflow.operators`` -- table operators: cleaning, cubes, clustering, hubs,
  corridors, networks and the explorer views
* ``odflow.plans``     -- the batch jobs that write the stage tables, and query
  entry points that take a folder of input tables
* ``odflow.streaming`` -- the trip cube and hourly pickups kept current from a
  stream of delivered files
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
