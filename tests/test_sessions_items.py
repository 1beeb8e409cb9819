"""Session walks and item graphs: reference SQL where it can state the result,
a brute-force union-find for the components."""

from __future__ import annotations

import pytest

from compare import assert_same_rows
from eventide.plans import sessions


def _brute_components(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    per_session = {}
    for s, i in rows:
        if i is None:
            continue
        parent.setdefault(i, i)
        per_session.setdefault(s, set()).add(i)
    for its in per_session.values():
        if 2 <= len(its) <= 100:
            its = sorted(its)
            for other in its[1:]:
                a, b = find(its[0]), find(other)
                if a != b:
                    parent[max(a, b)] = min(a, b)
    comp = {i: find(i) for i in parent}
    members = {}
    for i, c in comp.items():
        members.setdefault(c, []).append(i)
    return {i: (min(members[c]), len(members[c])) for i, c in comp.items()}


def test_visit_conversion_matches_reference_sql(spark, sf001, duck):
    assert_same_rows(sessions.visit_conversion_job(spark, sf001), duck, sessions.VISIT_CONVERSION_SQL)
