"""Stored-table analytics against their reference SQL, and the estimates against exact answers."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, rows_of_duck
from eventide.plans import stored

CASES = [
    (stored.daily_buy_revenue_job, stored.DAILY_BUY_REVENUE_SQL),
    (stored.revenue_by_item_job, stored.REVENUE_BY_ITEM_SQL),
    (stored.top_items_by_revenue_job, stored.TOP_ITEMS_BY_REVENUE_SQL),
    (stored.top_clicked_items_job, stored.TOP_CLICKED_ITEMS_SQL),
    (stored.category_form_mix_job, stored.CATEGORY_FORM_MIX_SQL),
    (stored.clicks_by_category_job, stored.CLICKS_BY_CATEGORY_SQL),
    (stored.session_activity_summary_job, stored.SESSION_ACTIVITY_SUMMARY_SQL),
    (stored.click_to_buy_conversion_by_item_job, stored.CLICK_TO_BUY_CONVERSION_BY_ITEM_SQL),
    (stored.session_funnel_stages_job, stored.SESSION_FUNNEL_STAGES_SQL),
    (stored.hot_session_detection_job, stored.HOT_SESSION_DETECTION_SQL),
    (stored.out_of_range_buy_values_job, stored.OUT_OF_RANGE_BUY_VALUES_SQL),
    (stored.item_price_drift_job, stored.ITEM_PRICE_DRIFT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, duck, job, sql):
    assert_same_rows(job(spark, sf001), duck, sql)


def test_distinct_sessions_within_five_percent(spark, sf001, duck):
    from eventide.plans.sqlparts import event_date, iso_ok
    exact = dict(((d, k), n) for d, k, n in rows_of_duck(duck, f"""
        SELECT {event_date('"timestamp"')}, 'buy', count(DISTINCT session_id) FROM stored_buy_rows
        WHERE {iso_ok('"timestamp"')} GROUP BY 1
        UNION ALL
        SELECT {event_date('"timestamp"')}, 'click', count(DISTINCT session_id) FROM stored_click_rows
        WHERE {iso_ok('"timestamp"')} GROUP BY 1"""))
    got = {(r.event_date, r.kind): r.estimated_sessions
           for r in stored.approx_distinct_sessions_per_day_job(spark, sf001).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        assert abs(got[key] - n) <= 0.05 * n


def test_quantiles_within_one_percent_rank(spark, sf001, duck):
    got = {r.measure: r for r in stored.approx_price_quantiles_job(spark, sf001).collect()}
    for measure, expr in (("price", "price::BIGINT"), ("line_total", "price::BIGINT * quantity")):
        vals = sorted(v for (v,) in duck.execute(f"SELECT {expr} FROM stored_buy_rows").fetchall())
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = got[measure][col]
            at_most = sum(1 for x in vals if x <= v)
            at_least = sum(1 for x in vals if x >= v)
            assert at_most >= (q - 0.01) * n and at_least >= (1 - q - 0.01) * n, (measure, q, v)


def test_heavy_hitters_bounds(spark, sf001, duck):
    counts = dict(duck.execute(
        "SELECT item_id, count(*) FROM stored_click_rows WHERE item_id IS NOT NULL GROUP BY 1").fetchall())
    n = sum(counts.values())
    got = {r.item_id: r.estimated_clicks for r in stored.approx_heavy_hitter_items_job(spark, sf001).collect()}
    for item, c in counts.items():
        if c >= 0.005 * n:
            assert item in got
        if c < 0.0025 * n:
            assert item not in got
    for item, est in got.items():
        assert abs(est - counts[item]) <= 0.02 * counts[item]
