"""Dates and stamps follow the instrument's zone, not the zone of the Spark session."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tickframe.functions.columns import epoch_date
from tickframe.operators.bars import fix_dst_stamps, local_session_dates

#: 2024-01-05 04:00 UTC is 23:00 of the day before in New York; the second stamp is an ordinary midnight there.
STAMPS = [1704427200, 1704690000]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_dates_do_not_depend_on_the_session(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        bars = spark.createDataFrame([("A", s) for s in STAMPS], "symbol string, s long").withColumn("ts", F.timestamp_seconds("s"))
        zones = spark.createDataFrame([("A", "America/New_York")], "symbol string, timezone string")
        rows = local_session_dates(bars, zones).select("s", F.col("session_date").cast("string"), epoch_date(F.col("s")).cast("string")).orderBy("s").collect()
        assert [tuple(r) for r in rows] == [(STAMPS[0], "2024-01-04", "2024-01-05"), (STAMPS[1], "2024-01-08", "2024-01-08")]
        fixed = fix_dst_stamps(bars, zones).select(F.unix_seconds("ts")).orderBy("s").collect()
        assert [r[0] for r in fixed] == [STAMPS[0] + 3600, STAMPS[1]]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
