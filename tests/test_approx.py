"""The approximate profiles against brute-force counts and ranks on the sf0.01 tables."""

from __future__ import annotations

import bisect

import duckdb

from ledgerlens.plans import quality


def test_distinct_estimates_within_bounds(spark, sf01):
    got = {(r.company, r.account): (r.partners, r.documents) for r in quality.approx_partner_reach(spark, sf01).collect()}
    exact = {(c, a): (p, d) for c, a, p, d in duckdb.sql(
        f"SELECT company, account, count(DISTINCT partner_id), count(DISTINCT (fiscal_year, doc_id)) "
        f"FROM '{sf01}/doc_lines.parquet' GROUP BY ALL").fetchall()}
    assert set(got) == set(exact)
    errors = []
    for k, counts in exact.items():
        for estimate, truth in zip(got[k], counts):
            if truth < 100:
                assert estimate == truth, (k, estimate, truth)
            elif truth:
                errors.append(abs(estimate - truth) / truth)
    assert all(e <= 0.15 for e in errors)
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_quantiles_are_group_values_near_the_exact_ranks(spark, sf01):
    rows = quality.approx_amount_quantiles(spark, sf01).collect()
    values = {}
    for company, atype, amount in duckdb.sql(
            f"SELECT company, account_type, local_amount FROM '{sf01}/doc_lines.parquet'").fetchall():
        values.setdefault((company, atype), []).append(amount)
    assert len(rows) == len(values)
    for r in rows:
        v = sorted(values[(r.company, r.account_type)])
        n = len(v)
        assert r.lines == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert est in v
            lo, hi = bisect.bisect_left(v, est), bisect.bisect_right(v, est)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r.company, r.account_type, q)
