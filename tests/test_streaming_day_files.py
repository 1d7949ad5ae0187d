"""Streams over day files whose lines come in several batches, in any order, with a stop in between."""

import os

import pytest
from pyspark.sql import functions as F

from tests.test_streaming import _rows, folders
from tickframe.operators import blocks as B
from tickframe.plans import market
from tickframe.plans.models import train_window_classifier
from tickframe.streaming import day_files as D
from tickframe.streaming.batches import run_to_end


@pytest.fixture(scope="module")
def sf(data_root):
    return os.path.join(data_root, "sf0.001")


def arrive(raw, path, part, files=2):
    """A third of all lines, drawn across all day files, in a few files."""
    third = raw.where(F.pmod(F.xxhash64("seq"), F.lit(3)) == part)
    third.repartitionByRange(files, F.desc("source")).write.mode("append").parquet(path)


def run_in_three_waves(raw, path, start):
    for part in range(3):
        arrive(raw, path, part)
        run_to_end(start())


def test_blocks_equal_the_batch_result(spark, sf, folders):
    inp, out, ckpt = folders
    run_in_three_waves(market.raw_ticks(spark, sf), inp, lambda: D.start_sequence_blocks(spark, inp, out, ckpt, n=40))
    want = B.label_tick_blocks(market.trades(spark, sf), 40)
    got = D.read_sequence_blocks(spark, out)
    assert want.count() > 10 and _rows(got, want.columns) == _rows(want, want.columns)


def test_signals_equal_the_batch_result(spark, sf, folders):
    inp, out, ckpt = folders
    model = f"{out}-model"
    train_window_classifier(market.stored_trades(spark, sf), model)
    run_in_three_waves(market.raw_ticks(spark, sf), inp, lambda: D.start_live_signals(spark, inp, out, ckpt, model))
    want = D.signals_of(market.trades(spark, sf), model)
    got = D.read_live_signals(spark, out)
    assert want.count() > 100 and _rows(got, want.columns) == _rows(want, want.columns)
