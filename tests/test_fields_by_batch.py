"""Fields made for many windows at a time."""

import numpy as np
import pytest
from tickframe.operators import encode as E


@pytest.fixture(scope="module")
def windows(spark):
    """Windows of 2 to 90 ticks, with repeated and fractional prices; one has a constant quantity."""
    rng = np.random.default_rng(7)
    rows = []
    for i, n in enumerate([2, 3, 4, 5, 7, 16, 33, 90]):
        price, quantity = (17000 + rng.integers(0, 40, n) / 4).tolist(), rng.integers(1, 9, n).astype(float).tolist()
        price[0], quantity[0], quantity[1] = 16990.0, 1.0, 1.0 if i == 2 else 12.0
        if i == 2:
            quantity = [1.0] * n
        rows.append(("f", f"s{i}", n, price, quantity, min(price), max(price), min(quantity), max(quantity)))
    return spark.createDataFrame(rows, "source string, sample_id string, n_ticks long, price array<double>, quantity array<double>, "
                                       "p_lo double, p_hi double, q_lo double, q_hi double").coalesce(1)


@pytest.mark.parametrize("batch_values", [1, 2_000_000])
def test_resized_fields_equal_cells_of_the_full_fields(windows, monkeypatch, batch_values):
    monkeypatch.setattr(E, "BATCH_VALUES", batch_values)
    full = {r["sample_id"]: r for r in E.angular_field(windows).collect()}
    got = E.resized_angular_fields(windows, 6).collect()
    assert {r["sample_id"] for r in got} == set(full) and len(got) == 7
    for r in got:
        n = full[r["sample_id"]]["n"]
        at = [int((i + 0.5) * n / 6) for i in range(6)]
        want = [(np.array(full[r["sample_id"]][c]).reshape(n, n)[np.ix_(at, at)] + 1) / 2 for c in ("price_field", "quantity_field")]
        assert r["size"] == 6 and r["data"] == np.array([*want, np.zeros((6, 6))]).ravel().tolist()
