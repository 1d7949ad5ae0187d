"""File layouts: raw day files, report CSVs, class folders and image trees
written and read back."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

import pandas as pd
import pytest

from tickframe.operators import ticks as T
from tickframe.operators.profit import profit_report
from tickframe.operators.trades import round_trips
from tickframe.plans import market


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="tickframe-test-", dir="/tmp")


def _trade_key(rows):
    return Counter((r["source"], r["symbol"], r["ts"], r["price"], r["quantity"]) for r in rows)


def tuple_of(value):
    return [tuple(v) for v in value] if isinstance(value, list) else value


def test_windows_stored_by_year_and_contract(spark, data_root, scratch):
    windows = market.label_time_windows(spark, os.path.join(data_root, "sf0.001"))
    out = os.path.join(scratch, "windows")
    market.write_windows(windows, out)
    back = spark.read.parquet(out)
    years = {r["year"] for r in back.select("year").distinct().collect()}
    assert years == {r["y"] for r in windows.selectExpr("year(window_start) AS y").distinct().collect()}
    cols = ["source", "symbol", "sample_id", "label", "n_ticks"]
    assert Counter(tuple(r) for r in back.select(*cols).collect()) == \
        Counter(tuple(r) for r in windows.select(*cols).collect())
    assert os.path.isdir(os.path.join(out, f"year={min(years)}"))
