"""Live visits against a plain grouping of all events, in one batch and in many with late events."""

from __future__ import annotations

import datetime as dt
import random

from eventide.session import new_run_dir
from eventide.sinks.visits import VisitStore
from eventide.streaming import flows
from test_profiles import iso_time

GAP = dt.timedelta(minutes=30)


def plain_visits(events: list[tuple]) -> dict:
    """(session, start) -> (end, clicks, buys, revenue, closed) of (session, time, price, quantity), price being null for clicks."""
    clock, out, open_visit = max(e[1] for e in events), {}, {}
    for session, t, price, quantity in sorted(events, key=lambda e: e[:2]):
        visit = open_visit.get(session)
        if visit is None or t - visit[1] > GAP:
            visit = open_visit[session] = [t, t, 0, 0, 0]
            out[session, t] = visit
        visit[1] = t
        visit[2 if price is None else 3] += 1
        visit[4] += (price or 0) * (quantity or 0)
    return {k: (end, clicks, buys, revenue, end < clock - GAP) for k, (_, end, clicks, buys, revenue) in out.items()}


def _utc(t: dt.datetime) -> dt.datetime:
    return t.replace(tzinfo=None) if t.tzinfo is None else t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def test_visits_of_the_topics(spark, sf0001):
    tables = flows.run_kinds(spark, f"{sf0001}/topic_messages.parquet", new_run_dir(spark, "visits-compare"))
    events = [(r.session_id, iso_time(r.timestamp), r.price if kind == "buy" else None, r.quantity if kind == "buy" else None)
              for kind, t in tables.items() for r in t.table.read().collect() if iso_time(r.timestamp) is not None]
    got = {(r.session_id, _utc(r.visit_start)): (_utc(r.visit_end), r.clicks, r.buys, r.revenue, r.closed) for r in flows.live_visits_job(spark, sf0001).collect()}
    assert got == plain_visits([(s, _utc(t), p, q) for s, t, p, q in events])


def test_late_events_join_and_correct_visits(spark):
    """Made-up events of three sessions in random batches, so that visits grow at both ends and join."""
    rng, start, path = random.Random(8), dt.datetime(2024, 3, 1), new_run_dir(spark, "visit-store")
    events = [(rng.choice("abc"), start + dt.timedelta(minutes=rng.randrange(1200)), rng.choice([None, 7]), 2) for _ in range(90)]
    events.sort(key=lambda e: e[1] + dt.timedelta(minutes=rng.choice([0, 0, 0, 600])))
    delivered = {}
    for n in range(5):
        # a new object each time, as after a restart, and each batch twice
        store, part = VisitStore(spark, path), events[18 * n : 18 * n + 18]
        store.ensure()
        rows = spark.createDataFrame([(s, t.strftime("%Y-%m-%dT%H:%M:%SZ"), "click" if p is None else "buy", p, q) for s, t, p, q in part] + [("a", "junk", "buy", 1, 1)],
                                     "session_id string, timestamp string, kind string, price int, quantity int")
        store.write(rows, f"b{n}")
        store.write(rows, f"b{n}")
        want = plain_visits(events[: 18 * n + 18])
        assert {(r.session_id, _utc(r.visit_start)): (_utc(r.visit_end), r.clicks, r.buys, r.revenue, r.closed) for r in store.read().collect()} == want
        for r in store.deliveries.read().where(f"version = {n + 1}").collect():
            delivered[r.session_id, _utc(r.visit_start)] = None if r.gone else (_utc(r.visit_end), r.clicks, r.buys, r.revenue, True)
        assert {k: v for k, v in delivered.items() if v} == {k: v for k, v in want.items() if v[-1]}


def test_a_batch_looks_only_at_visits_near_it(spark, monkeypatch):
    """Made-up visits of 300 sessions, then one more event of one of them."""
    store, looked_at = VisitStore(spark, new_run_dir(spark, "visit-store")), []
    store.ensure()
    rows = lambda sessions, time: sessions.selectExpr("cast(id as string) as session_id", f"'{time}' as timestamp", "'click' as kind", "cast(null as int) as price", "cast(null as int) as quantity")
    store.write(rows(spark.range(300), "2024-03-01T10:00:00Z"), "b0")
    store.write(rows(spark.range(300, 301), "2024-03-01T12:00:00Z"), "b1")
    latest = VisitStore.latest
    monkeypatch.setattr(VisitStore, "latest", staticmethod(lambda df: looked_at.append(df.count()) or latest(df)))
    store.write(rows(spark.range(1), "2024-03-01T10:20:00Z"), "b2")
    assert looked_at == [1, 1]
    assert store.read().where("session_id = '0'").first().clicks == 2


def test_changes_are_worked_out_once(spark, monkeypatch):
    """Made-up events: one visit grows, one swallows a later one, one closes, and a buy without a price keeps its visit."""
    store, plans = VisitStore(spark, new_run_dir(spark, "visit-store")), []
    store.ensure()
    rows = lambda *events: spark.createDataFrame([(s, t and f"2024-03-01T{t}:00Z", "buy" if q else "click", None, q) for s, t, q in events],
                                                 "session_id string, timestamp string, kind string, price int, quantity int")
    store.write(rows(("a", "10:00", None), ("a", "10:50", None), ("b", "10:00", 2), ("c", "10:55", None), ("c", None, None)), "b0")
    commit = store.visits.commit
    monkeypatch.setattr(store.visits, "commit", lambda df, key: plans.append(df._jdf.queryExecution().optimizedPlan().toString()) or commit(df, key))
    store.write(rows(("a", "10:25", None), ("b", "10:10", None), ("d", "12:00", None)), "b1")
    assert len(plans) == 1 and "Join" not in plans[0] and "Aggregate" not in plans[0]
    at = lambda t: _utc(t).strftime("%H:%M")
    assert {(r.session_id, at(r.visit_start), at(r.visit_end), r.clicks, r.buys, r.revenue, r.closed) for r in store.read().collect()} == {
        ("a", "10:00", "10:50", 3, 0, 0, True), ("b", "10:00", "10:10", 1, 1, 0, True), ("c", "10:55", "10:55", 1, 0, 0, True), ("d", "12:00", "12:00", 1, 0, 0, False)}
    delivered = {(r.session_id, at(r.visit_start), r.gone) for r in store.deliveries.read().where("version = 2").collect()}
    assert delivered == {("a", "10:00", False), ("b", "10:00", False), ("c", "10:55", False)}
