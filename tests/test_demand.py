"""The demand forecast against the units that were sold in its test period."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import numpy as np

from conftest import data_root
from eventide.plans import demand
from test_profiles import iso_time


def test_forecast_beats_repeating_the_last_weeks(spark):
    buys = spark.read.parquet(os.path.join(data_root(), "sf0.1", "shop_buy_rows.parquet"))
    sold = [(iso_time(r.timestamp).date(), r.item_id, r.quantity) for r in buys.collect() if r.item_id is not None and iso_time(r.timestamp) is not None]
    last = max(day for day, _, _ in sold)
    starts = [last - dt.timedelta(days=27 + 28 * k) for k in (0, 1)]
    real, before = Counter(), Counter()
    for day, item, n in sold:
        if day >= starts[0]:
            real[item] += n
        elif day >= starts[1]:
            before[item] += n
    rows = demand.item_demand_forecast(buys).collect()
    test = {r.item_id: r.expected_units for r in rows if r.period == "test"}
    assert set(test) == {item for day, item, _ in sold if day < starts[0]}
    assert {r.item_id for r in rows if r.period == "next"} == {item for _, item, _ in sold}
    assert {(r.period, r.first_day) for r in rows} == {("test", starts[0]), ("next", last + dt.timedelta(days=1))}
    want, got, repeated = (np.array([c[i] for i in test], float) for c in (real, test, before))
    assert ((got - want) ** 2).sum() < ((repeated - want) ** 2).sum()
    differ = np.sign(want[:, None] - want[None, :])
    agree = np.where(got[:, None] == got[None, :], 0.5, np.sign(got[:, None] - got[None, :]) == differ)[differ != 0].mean()
    assert agree >= 0.7


def test_sales_in_the_test_period_do_not_change_its_forecast(spark):
    rows = [("a", f"2024-0{m}-10T10:00:00Z", m) for m in range(1, 7)] + [("b", "2024-01-10T10:00:00Z", 3), ("c", "junk", 1), (None, "2024-01-10T10:00:00Z", 1)]
    schema = "item_id string, timestamp string, quantity int"
    forecasts = [{r.item_id: r.expected_units for r in demand.item_demand_forecast(spark.createDataFrame(rows + more, schema)).collect() if r.period == "test"}
                 for more in ([], [("a", "2024-06-09T10:00:00Z", 500), ("z", "2024-05-14T10:00:00Z", 9)])]
    assert forecasts[0] == forecasts[1] and set(forecasts[0]) == {"a", "b"}
    assert demand.item_demand_forecast(spark.createDataFrame([], schema)).count() == 0
