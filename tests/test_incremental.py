import datetime as dt

import pytest
from pyspark.sql import functions as F

from odflow.operators.cube import CUBE_KEYS, trip_cube
from odflow.plans.incremental import CubeStore, rebuild_equals
from odflow.sources.trips import scan_trips
from odflow.streaming import cube_stream
from odflow.streaming.cube_stream import HourlyPickupStore, run_cube_stream, run_hourly_stream

SCHEMA = ("tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
          "PULocationID int, DOLocationID int, fare_amount double, trip_distance double, "
          "passenger_count double, source_file string")


class StoppedStore(CubeStore):
    """A store whose run ends just before it commits."""

    def _commit(self, rows):
        raise InterruptedError


def test_merge_counts_each_file_once_and_survives_a_stop(spark, small_dir, scratch):
    trips = scan_trips(spark, [f"{small_dir}/taxi_trips.parquet", f"{small_dir}/taxi_trips_early.parquet"])
    store = CubeStore(spark, f"{scratch}/store")
    first = trips.where(F.pmod(F.xxhash64("source_file"), F.lit(2)) == 0)
    assert store.merge(first) == 1
    with pytest.raises(InterruptedError):
        StoppedStore(spark, f"{scratch}/store").merge(trips)
    assert store.version() == 1
    assert store.merge(trips) == 2
    assert store.merge(trips) == 2          # nothing new: no third version
    assert rebuild_equals(store.current(), trip_cube(trips)).count() == 0


def _write_month(spark, folder, month, n):
    rows = [(dt.datetime(2024, month, 1 + i % 20, 8), dt.datetime(2024, month, 1 + i % 20, 9),
             1 + i % 3, 2, 10.0, 1.0, 1.0, f"yellow_tripdata_2024-{month:02d}_0000.parquet") for i in range(n)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_stream_resumes_without_double_counting(spark, scratch):
    src = f"{scratch}/incoming"
    _write_month(spark, src, 1, 30)
    _write_month(spark, src, 2, 20)
    store, ckpt = f"{scratch}/cube", f"{scratch}/ckpt"
    run_cube_stream(spark, [src], store, ckpt)
    assert CubeStore(spark, store).current().agg(F.sum("count")).first()[0] == 50
    _write_month(spark, src, 3, 7)
    run_cube_stream(spark, [src], store, ckpt)
    run_cube_stream(spark, [src], store, ckpt)
    got = CubeStore(spark, store).current()
    assert got.agg(F.sum("count")).first()[0] == 57
    assert rebuild_equals(got, trip_cube(spark.read.parquet(src))).count() == 0


def test_hourly_stream_counts_kept_trips(spark, scratch):
    src = f"{scratch}/incoming"
    _write_month(spark, src, 4, 12)
    run_hourly_stream(spark, [src], f"{scratch}/hourly", f"{scratch}/ckpt")
    run_hourly_stream(spark, [src], f"{scratch}/hourly", f"{scratch}/ckpt")
    got = HourlyPickupStore(spark, f"{scratch}/hourly").current()
    assert got.agg(F.sum("trips")).first()[0] == 12
    assert got.where(F.hour("window_start") != 8).count() == 0


def test_hourly_store_without_batches_is_empty(spark, scratch):
    got = HourlyPickupStore(spark, f"{scratch}/never-written").current()
    assert got.count() == 0
    assert got.columns == ["window_start", "PULocationID", "trips"]


def _counts(spark, trips):
    return spark.createDataFrame([(dt.datetime(2024, 1, 1, i % 3), 7, n) for i, n in enumerate(trips)], cube_stream.HOURLY_SCHEMA)


def test_a_replayed_batch_of_pickups_counts_once(spark, scratch, monkeypatch):
    monkeypatch.setattr(cube_stream, "FANOUT", 3)
    store = HourlyPickupStore(spark, f"{scratch}/hourly")
    for batch in range(11):
        store.write_batch(_counts(spark, [1, 10, 100]), f"stream#{batch}")
        store.write_batch(_counts(spark, [1, 10, 100]), f"stream#{batch}")
    assert sorted(r.trips for r in store.current().collect()) == [11, 110, 1100]
    assert len(store._live(store._commits())[1]) == 3  # 11 batches: 9 in one table, 1 + 1


def test_a_stream_of_pickups_goes_on_after_a_stop_before_its_commit(spark, scratch, monkeypatch):
    src = f"{scratch}/incoming"
    _write_month(spark, src, 4, 12)
    write = HourlyPickupStore.write_batch

    def stop_after_writing(self, partial, batch):
        write(self, partial, batch)
        raise InterruptedError

    with monkeypatch.context() as stopped, pytest.raises(Exception, match="InterruptedError"):
        stopped.setattr(HourlyPickupStore, "write_batch", stop_after_writing)
        run_hourly_stream(spark, [src], f"{scratch}/hourly", f"{scratch}/ckpt")
    run_hourly_stream(spark, [src], f"{scratch}/hourly", f"{scratch}/ckpt")
    assert HourlyPickupStore(spark, f"{scratch}/hourly").current().agg(F.sum("trips")).first()[0] == 12


MIXED = [("a.parquet", 1, 5), ("a.parquet", 2, 3), ("b.parquet", 2, 4), ("c.parquet", 3, 2)]


def _files(spark, files):
    """Made-up trips: (file, month of the pickup, how many)."""
    rows = [(dt.datetime(2024, month, 3, 8), dt.datetime(2024, month, 3, 9), 1, 2, 10.0, 1.0, 1.0, name) for name, month, n in files for _ in range(n)]
    return spark.createDataFrame(rows, SCHEMA)


def test_a_corrected_file_replaces_its_trips_in_all_months(spark, scratch):
    store = CubeStore(spark, f"{scratch}/store")
    store.merge(_files(spark, MIXED[:2]))
    store.merge(_files(spark, [("a.parquet", 1, 1)]), batch="stream#0")  # a late part of the same file
    store.merge(_files(spark, MIXED[2:]))
    with pytest.raises(InterruptedError):
        StoppedStore(spark, f"{scratch}/store").correct(_files(spark, [("a.parquet", 1, 9)]))
    corrected = [("a.parquet", 1, 2), ("d.parquet", 4, 1)]
    for _ in range(2):
        store.correct(_files(spark, corrected), files=["c.parquet"])
        got = store.current()
        assert rebuild_equals(got, trip_cube(_files(spark, [*corrected, MIXED[2]]))).count() == 0
        assert {r.trip_date.month for r in got.collect()} == {1, 2, 4}  # the third month is empty now
    store.merge(_files(spark, [("c.parquet", 3, 2)]))  # known, though without trips
    assert store.current().where("month(trip_date) = 3").count() == 0
