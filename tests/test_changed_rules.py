"""Times at clock changes, constant channels, relabelled windows, averaged fields and the cleaning plan."""

import datetime as dt
import io
from contextlib import redirect_stdout

import numpy as np
import pytest
from pyspark.sql import functions as F
from tickframe.functions import columns as C
from tickframe.operators import encode as E
from tickframe.operators.ticks import clean_exchange_ticks


@pytest.fixture
def new_york(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


def test_times_skipped_by_a_clock_change(new_york):
    row = new_york.createDataFrame([("20240310", "02:30:05.123456", "2024-03-10 02:30", "TXFB4_20240310_023005")], "d string, t string, log string, name string")
    ts = C.parse_tick_time("d", "t")
    got = row.select(ts.cast("string"), C.sample_id(F.lit("TXFB4"), ts), C.name_time("name").cast("string"), C.parse_log_time("log").cast("string")).first()
    assert list(got) == ["2024-03-10 02:30:05.123456", "TXFB4_20240310_023005", "2024-03-10 02:30:05", "2024-03-10 02:30:00"]


def test_constant_fraction_standardises_to_zero(spark):
    row = spark.createDataFrame([("f", "s", [0.1] * 3, [1.0, 2.0, 3.0])], "source string, sample_id string, price array<double>, quantity array<double>")
    got = E.standardize_sample(row).first()["features"]
    assert got[:3] == [0.0] * 3
    assert np.allclose(got[3:], [-1.2247449, 0, 1.2247449])


def test_cleaning_shuffles_raw_rows_once(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/exchange_ticks.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")  # the raw table is larger, the list of bad files is not
    try:
        with redirect_stdout(io.StringIO()) as plan:
            clean_exchange_ticks(raw).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffles = [line for line in plan.getvalue().splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1 and "match_id" in shuffles[0]
    assert "BroadcastHashJoin" in plan.getvalue()


def test_wall_times_read_short_hours(spark):
    row = spark.createDataFrame([("20240102", "9:05:03.123")], "d string, t string")
    assert row.select(C.parse_tick_time("d", "t")).first()[0] == dt.datetime(2024, 1, 2, 9, 5, 3, 123000)
