import datetime as dt

from pyspark.sql import functions as F

from odflow.functions import calendar as cal

# US federal holidays with observed days, 2023-2025, as published calendars list them.
EXPECTED_HOLIDAYS = """
2023-01-01 2023-01-02 2023-01-16 2023-02-20 2023-05-29 2023-06-19 2023-07-04 2023-09-04
2023-10-09 2023-11-10 2023-11-11 2023-11-23 2023-12-25
2024-01-01 2024-01-15 2024-02-19 2024-05-27 2024-06-19 2024-07-04 2024-09-02 2024-10-14
2024-11-11 2024-11-28 2024-12-25
2025-01-01 2025-01-20 2025-02-17 2025-05-26 2025-06-19 2025-07-04 2025-09-01 2025-10-13
2025-11-11 2025-11-27 2025-12-25
""".split()


def test_holiday_dates_match_published_calendar():
    got = [d.isoformat() for d in cal.holiday_dates((2023, 2024, 2025))]
    assert got == EXPECTED_HOLIDAYS
    assert len(got) == 35


def test_saturday_new_year_observed_in_previous_year():
    # 1 January 2022 was a Saturday.
    assert dt.date(2021, 12, 31) in cal.holiday_dates([2022])


def test_juneteenth_only_from_2021():
    assert dt.date(2020, 6, 19) not in cal.holiday_dates([2020])
    assert dt.date(2021, 6, 18) in cal.holiday_dates([2021])  # Saturday, observed Friday


def test_hour_binnings_cover_every_hour(spark):
    df = spark.range(24).select(F.col("id").cast("int").alias("h"))
    rows = {r["h"]: (r["tp"], r["dp"], r["six"]) for r in df.select(
        "h", cal.time_period("h").alias("tp"), cal.daypart("h").alias("dp"),
        cal.six_hour_bin("h").alias("six")).collect()}
    tp = {h: rows[h][0] for h in rows}
    assert [h for h in range(24) if tp[h] == "morning_rush"] == [5, 6, 7, 8]
    assert [h for h in range(24) if tp[h] == "late_morning"] == [9, 10, 11]
    assert [h for h in range(24) if tp[h] == "lunch"] == [12, 13]
    assert [h for h in range(24) if tp[h] == "afternoon"] == [14, 15, 16]
    assert [h for h in range(24) if tp[h] == "evening_rush"] == [17, 18, 19]
    assert [h for h in range(24) if tp[h] == "evening"] == [20, 21, 22]
    assert [h for h in range(24) if tp[h] == "night"] == [0, 1, 2, 3, 4, 23]
    dp = {h: rows[h][1] for h in rows}
    assert [h for h in range(24) if dp[h] == "morning"] == [6, 7, 8, 9]
    assert [h for h in range(24) if dp[h] == "midday"] == list(range(10, 16))
    assert [h for h in range(24) if dp[h] == "evening"] == [16, 17, 18, 19]
    assert [h for h in range(24) if dp[h] == "night"] == [0, 1, 2, 3, 4, 5, 20, 21, 22, 23]
    six = {h: rows[h][2] for h in rows}
    assert {six[h] for h in range(6)} == {"00-06"} and {six[h] for h in range(18, 24)} == {"18-24"}
    assert {six[h] for h in range(6, 12)} == {"06-12"} and {six[h] for h in range(12, 18)} == {"12-18"}


def test_weekday_index_and_name(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 11),), (dt.date(2024, 3, 17),)], "d date")
    rows = df.select(cal.weekday_index("d").alias("i"), cal.weekday_name("d").alias("n")).collect()
    assert [(r["i"], r["n"]) for r in rows] == [(0, "Monday"), (6, "Sunday")]


def test_flag_holidays_with_caller_calendar(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 1),), (dt.date(2024, 1, 2),), (None,)], "trip_date date")
    calendar = spark.createDataFrame([(dt.date(2024, 1, 2),), (dt.date(2024, 1, 2),)], "holiday_date date")
    got = {r["trip_date"]: r["is_public_holiday"]
           for r in cal.flag_holidays(df, calendar).collect()}
    assert got == {dt.date(2024, 1, 1): False, dt.date(2024, 1, 2): True, None: False}
