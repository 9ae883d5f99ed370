import datetime as dt
import os
import tempfile

import pytest

from lines import make_lines
from margenta.plans.customers import tier_migration
from margenta.plans.upsert import merged_batches, monthly_totals_upsert
from margenta.sources.snapshots import Snapshots
from margenta.sources.periods import ControlTableError, control_periods


def test_control_table_needs_exactly_one_row(spark):
    empty = spark.createDataFrame([], "current_period string, comparison_period string")
    two = spark.createDataFrame([("2026-06", "2026-05"), ("2026-07", "2026-06")], "current_period string, comparison_period string")
    for control in (empty, two):
        with pytest.raises(ControlTableError):
            control_periods(control)


def test_second_upsert_merges_only_new_load_dates(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [dict(line_id=d, sales_amt=10, loaded_at=dt.datetime(2026, 3, d)) for d in range(1, 8)]
    monthly_totals_upsert(spark, make_lines(spark, rows[:6]), root)
    before = merged_batches(spark, root)
    totals = monthly_totals_upsert(spark, make_lines(spark, rows), root)
    assert merged_batches(spark, root) - before == {"2026-03-07_2026-03-07"}
    assert [r.line_count for r in totals.collect()] == [7]


def test_later_loads_of_a_merged_date_count(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [dict(line_id=i, sales_amt=10, loaded_at=dt.datetime(2026, 3, 7, i)) for i in range(1, 5)]
    rows.append(dict(line_id=1, period_month="2026-03", sales_amt=7, loaded_at=dt.datetime(2026, 3, 7, 9)))
    monthly_totals_upsert(spark, make_lines(spark, rows[:3]), root)
    totals = monthly_totals_upsert(spark, make_lines(spark, rows), root).orderBy("period_month").collect()
    assert [(r.period_month, r.line_count, int(r.revenue)) for r in totals] == [("2026-02", 3, 30), ("2026-03", 1, 7)]


@pytest.mark.parametrize("writes", range(4))
def test_a_merge_stopped_at_any_write_loses_nothing(spark, monkeypatch, writes):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    rows = [dict(line_id=i, period_month=f"2026-0{1 + i % 3}", sales_amt=i, loaded_at=dt.datetime(2026, 3, 1 + i // 4)) for i in range(12)]
    rows += [dict(line_id=i, period_month="2026-02", sales_amt=50 + i, loaded_at=dt.datetime(2026, 3, 6)) for i in range(5)]
    left = [writes]

    def stopping(step):
        def run(*args):
            if not left[0]:
                raise KeyboardInterrupt
            left[0] -= 1
            return step(*args)
        return run

    monthly_totals_upsert(spark, make_lines(spark, rows[:6]), root)
    with monkeypatch.context() as patch:
        for step in ("write", "publish"):
            patch.setattr(Snapshots, step, stopping(getattr(Snapshots, step)))
        with pytest.raises(KeyboardInterrupt):
            monthly_totals_upsert(spark, make_lines(spark, rows), root)
    got = monthly_totals_upsert(spark, make_lines(spark, rows), root)
    want = monthly_totals_upsert(spark, make_lines(spark, rows), f"{root}/whole", nightly=0)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_missing_tiers_are_no_tier_change(spark):
    rows = [dict(line_id=i, period_month=f"2026-0{i}", customer_tier=t) for i, t in enumerate(["A", None, "A", "B"], 1)]
    changes = tier_migration(make_lines(spark, rows)).collect()
    assert [(r.previous_month, r.period_month, r.previous_tier, r.tier) for r in changes] == [("2026-03", "2026-04", "A", "B")]
