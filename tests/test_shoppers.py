"""Active sessions, buyer scores and click paths against exact or brute-force versions."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from compare import assert_same_rows
from eventide.plans import activity, buyers, paths
from eventide.session import new_run_dir
from test_profiles import iso_time


def test_active_sessions_are_near_the_exact_count(spark, sf001):
    by_day = defaultdict(set)
    for kind in ("buy", "click"):
        for r in spark.read.parquet(f"{sf001}/stored_{kind}_rows.parquet").select("session_id", "timestamp").collect():
            if iso_time(r.timestamp) is not None:
                by_day[iso_time(r.timestamp).date()].add(r.session_id)
    rows = activity.active_sessions_by_range_job(spark, sf001).collect()
    assert {(r.last_day, r.days) for r in rows} == {(d, n) for d in by_day for n in (7, 28)} and len(rows) == 2 * len(by_day)
    for r in rows:
        exact = len(set().union(*[by_day.get(r.last_day - dt.timedelta(days=i), set()) for i in range(r.days)]))
        assert abs(r.estimated_sessions - exact) <= 0.05 * exact


def test_summaries_of_one_batch_count_once(spark):
    table = activity.summaries(spark, new_run_dir(spark, "activity-test"))
    table.ensure()
    events = spark.createDataFrame([("a", "2024-03-01T10:00:00Z"), ("b", "2024-03-01T10:00:00Z"), ("a", "2024-03-05T10:00:00Z"), ("c", "junk")], "session_id string, timestamp string")
    for key in ("first", "first", "again"):
        activity.add_events(table, events, key)
    got = {(r.last_day.day, r.days): round(r.estimated_sessions) for r in activity.active_sessions(table, (1, 5)).collect()}
    assert got == {(1, 1): 2, (1, 5): 2, (5, 1): 1, (5, 5): 2}


def test_buyer_scores_match_reference_sql(spark, sf001, duck):
    duck.execute(f"CREATE OR REPLACE VIEW shop_buy_rows AS SELECT * FROM read_parquet('{sf001}/shop_buy_rows.parquet')")
    assert_same_rows(buyers.buyer_value_scores_job(spark, sf001), duck, buyers.BUYER_VALUE_SCORES_SQL)


def test_scores_of_few_equal_and_no_buyers(spark):
    rows = [(s, "2024-03-01T10:00:00Z", 5, 1) for s in "abcdefg"] + [("h", "2024-03-02T10:00:00Z", 2**31 - 1, 2**31 - 1), ("i", "junk", 5, 1)]
    buys = spark.createDataFrame(rows, "session_id string, timestamp string, price int, quantity int")
    got = {r.session_id: (r.recency_score, r.frequency_score, r.revenue_score) for r in buyers.buyer_value_scores(buys).collect()}
    assert got == {**dict.fromkeys("abcdefg", (1, 1, 1)), "h": (5, 1, 5)}
    assert buyers.buyer_value_scores(buys.where("false")).count() == 0


def _contains(steps: tuple, path: tuple) -> bool:
    rest = iter(steps)
    return all(item in rest for item in path)


def test_click_paths_equal_a_count_of_all_subsequences(spark):
    """Made-up visits: items A to E in many orders, with items missing, repeated, at one time, and visits of one step."""
    start, rows, visits = dt.datetime(2024, 3, 1), [], []
    orders = list(itertools.permutations("ABC")) + [("A", "A", "B"), ("A", "B", "A", "B"), ("D",), ("E", "E"), ("A", "C", "D", "B", "A")]
    for n, steps in enumerate(orders * 3 + orders[:5]):
        # two visits to a session, exactly over half an hour apart
        at = start + dt.timedelta(hours=n // 2 * 5, minutes=(n % 2) * (30 + len(orders[(n - 1) % len(orders)])), seconds=n % 2)
        for i, item in enumerate(steps):
            rows.append((len(rows), f"s{n // 2}", (at + dt.timedelta(minutes=i)).strftime("%Y-%m-%dT%H:%M:%SZ"), item))
        visits.append(tuple(k for k, _ in itertools.groupby(steps)))
    rows += [(9000, "s0", "junk", "A"), (9001, "s0", "2024-03-01T00:00:30Z", None)]
    clicks = spark.createDataFrame(rows, "idx long, session_id string, timestamp string, item_id string")
    assert Counter(tuple(r.steps) for r in paths.visit_steps(clicks).collect()) == Counter(visits)
    candidates = {p for v in visits for k in range(2, len(v) + 1) for p in itertools.combinations(v, k)}
    want = {p: n for p in candidates if (n := sum(_contains(v, p) for v in visits)) >= 3}
    got = paths.frequent_click_paths(clicks).collect()
    assert {tuple(r.path): r.visits for r in got} == want and len(got) == len(want)
    assert paths.frequent_click_paths(clicks.where(F.lit(False))).count() == 0
