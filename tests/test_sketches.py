"""The approximate reports stay within their stated error against exact answers."""

import math
import os

import pytest

import oracle
from margenta.plans import sketches


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def _within(est, exact):
    err = abs(est - exact)
    return err <= 0.05 * exact + 1, err <= 0.20 * exact + 1


def _check_counts(estimates, exact):
    assert set(estimates) == set(exact)
    close = [_within(estimates[k], exact[k]) for k in exact]
    assert all(loose for _, loose in close)
    assert sum(tight for tight, _ in close) >= 0.95 * len(close)


def test_distinct_products_within_error(spark, folder):
    got = {(r.parentname, r.period_month): r.est_products for r in sketches.approx_distinct_products_job(spark, folder).collect()}
    exact = {
        (a, m): n
        for a, m, n in oracle.duck(folder).execute(
            "SELECT parentname, period_month, count(DISTINCT item_sn2) FROM margin_lines "
            "WHERE parentname IS NOT NULL GROUP BY ALL"
        ).fetchall()
    }
    _check_counts(got, exact)


def test_active_accounts_within_error(spark, folder):
    got = {(r.region, r.period_month): r.est_accounts for r in sketches.approx_active_accounts_job(spark, folder).collect()}
    exact = {
        (a, m): n
        for a, m, n in oracle.duck(folder).execute(
            "SELECT price_branch_region, period_month, count(DISTINCT parentname) FROM margin_lines GROUP BY ALL"
        ).fetchall()
    }
    _check_counts(got, exact)


def test_margin_quantiles_have_ranks_close_to_exact(spark, folder):
    rows = sketches.approx_margin_quantiles_job(spark, folder).collect()
    margins = {}
    for m, c, v in oracle.duck(folder).execute(
        "SELECT period_month, customer_type, CAST(sales_amt - cogs_amt AS DOUBLE) * 100.0 / CAST(sales_amt AS DOUBLE) "
        "FROM margin_lines WHERE is_tfa IS FALSE AND is_service IS FALSE AND is_period_crossover IS FALSE "
        "AND sales_amt > 0 AND cogs_amt IS NOT NULL"
    ).fetchall():
        margins.setdefault((m, c), []).append(v)
    assert {(r.period_month, r.channel) for r in rows} == set(margins)
    for r in rows:
        values = sorted(margins[(r.period_month, r.channel)])
        n = len(values)
        assert r.lines == n
        assert r.p10 <= r.p50 <= r.p90
        for q, got in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            low = sum(1 for v in values if v < got - 1e-9) + 1
            high = sum(1 for v in values if v <= got + 1e-9)
            assert low - 0.01 * n <= target <= high + 0.01 * n
