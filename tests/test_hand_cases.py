"""Small tables with answers worked out by hand: summary, bridge, regions, placements, pricing."""

from decimal import Decimal

import pytest

from lines import make_lines
from margenta.operators.realization import realization_detail
from margenta.operators.segments import regional_margin
from margenta.operators.totals import period_totals
from margenta.plans.bridge import margin_bridge
from margenta.plans.segments import regional_performance
from margenta.plans.summary import margin_history, margin_summary
from margenta.plans.tools import tfa_conversion_status
from margenta.sources.periods import Periods

PERIODS = Periods(current="2026-02", comparison="2026-01")
D = Decimal


@pytest.fixture(scope="module")
def summary_lines(spark):
    rows = [
        ("2026-01-05", "INDUSTRIAL", "Texas", {}, 600, 420),
        ("2026-01-06", "DEALER", "South", {}, 400, 320),
        ("2026-01-06", "INDUSTRIAL", "Texas", {"is_tfa": True}, 0, 20),
        ("2026-02-02", "INDUSTRIAL", "Texas", {}, 500, 340),
        ("2026-02-03", "DEALER", "Corporate", {}, 500, 410),
        ("2026-02-03", "INDUSTRIAL", "Texas", {"is_tfa": True}, 0, 55),
        ("2026-02-04", "DEALER", "South", {"is_service": True}, 100, 40),
        ("2026-02-04", "INDUSTRIAL", "Texas", {"is_period_crossover": True}, 150, 120),
    ]
    return make_lines(
        spark,
        [
            dict(txn_date=d, period_month=d[:7], customer_type=c, price_branch_region=r, sales_amt=s, cogs_amt=k, **f)
            for d, c, r, f, s, k in rows
        ],
    )


def test_margin_summary(summary_lines):
    rows = {r.period_month: r for r in margin_summary(period_totals(summary_lines, PERIODS)).collect()}
    jan, feb = rows["2026-01"], rows["2026-02"]
    assert (jan.period_label, jan.period_days_calc, jan.blended_revenue, jan.blended_gp) == ("Comparison", 2, D("1000.00"), D("240.00"))
    assert (jan.blended_margin_pct, jan.core_margin_pct, jan.tfa_drag_pp) == (D("24.00"), D("26.00"), D("-2.00"))
    assert (jan.revenue_per_day, jan.core_gp_per_day) == (D("500.00"), D("130.00"))
    assert (feb.period_label, feb.period_days_calc, feb.blended_revenue, feb.blended_gp) == ("Current", 3, D("1250.00"), D("285.00"))
    assert (feb.blended_margin_pct, feb.core_margin_pct, feb.tfa_drag_pp) == (D("22.80"), D("25.00"), D("-4.40"))
    assert (feb.revenue_per_day, feb.core_gp_per_day) == (D("416.67"), D("83.33"))


def test_margin_history_agrees_with_summary(summary_lines):
    rows = {r.period_month: r for r in margin_history(summary_lines, months=6, as_of="2026-02-15").collect()}
    assert rows["2026-02"].blended_margin_pct == D("22.80")
    assert rows["2026-02"].core_margin_pct == D("25.00")
    assert rows["2026-01"].tfa_drag_pp == D("-2.00")


def test_bridge_steps_add_up(summary_lines):
    steps = [r.bridge_value_pp for r in margin_bridge(summary_lines, PERIODS).collect()]
    assert steps == [D("24.00"), D("-1.00"), D("0.40"), D("-2.40"), D("1.80"), D("22.80")]
    assert sum(steps[:5]) == steps[5]


def test_regional_bridge_adds_up_and_names_regions(summary_lines):
    from margenta.plans.bridge import margin_bridge_by_region

    rows = margin_bridge_by_region(summary_lines, PERIODS).collect()
    values = [r.bridge_value_pp for r in rows]
    assert [r.bridge_component for r in rows][1:3] == ["Region Mix", "Within-Region Rate"]
    assert values[0] == D("24.00") and values[5] == D("22.80") and values[3] == D("-2.40")
    assert sum(values[:5]) == values[5]


def test_regions_drop_corporate_and_keep_period_share(summary_lines):
    rows = regional_performance(regional_margin(summary_lines, PERIODS)).where("period_label = 'Current'").collect()
    assert [(r.region, r.revenue_share_pct) for r in rows] == [("Texas", D("50.00"))]


def test_bridge_is_null_without_revenue(spark):
    lines = make_lines(spark, [dict(period_month="2026-02", sales_amt=100, cogs_amt=60)])
    steps = {r.step: r.bridge_value_pp for r in margin_bridge(lines, PERIODS).collect()}
    assert len(steps) == 6
    assert steps[1] is None and steps[2] is None and steps[3] is None and steps[5] is None
    assert steps[6] == D("40.00")


def _placement_lines(spark):
    feb_tools = {
        "GROW": -900, "FLAT": -800, "IDLE": -700, "FRESH": -600, "SILENT": -550, "NETZERO": -560,
        "CREDIT": -650, "EDGE": -500, "CENT": D("-500.01"), "NULL": -950,
    }
    jan_core = {"GROW": [100], "FLAT": [200], "IDLE": [100], "NETZERO": [50, -50], "CREDIT": [-100],
                "EDGE": [100], "CENT": [100], "SPLIT": [100], "THIN": [100], "NULL": [100]}
    feb_core = {"GROW": [200], "FLAT": [200], "FRESH": [300], "NETZERO": [10], "CREDIT": [-50],
                "EDGE": [200], "CENT": [-50], "SPLIT": [400], "THIN": [200], "NULL": [200]}
    rows = []

    def name(n):
        return None if n == "NULL" else n

    for acct, gp in feb_tools.items():
        rows.append(dict(parentname=name(acct), is_tfa=True, gl_code="FASTENER TOOLS", sales_amt=0, cogs_amt=-D(str(gp))))
    for region, gp in (("Texas", 1000), ("South", 750)):
        rows.append(dict(parentname="SPLIT", price_branch_region=region, is_tfa=True, gl_code="FASTENER TOOLS",
                         sales_amt=0, cogs_amt=gp))
    for region in ("Texas", "South"):
        rows.append(dict(parentname="THIN", price_branch_region=region, is_tfa=True, gl_code="FASTENER TOOLS",
                         sales_amt=0, cogs_amt=300))
    for month, table in (("2026-01", jan_core), ("2026-02", feb_core)):
        for acct, amounts in table.items():
            for a in amounts:
                rows.append(dict(parentname=name(acct), period_month=month, sales_amt=a, cogs_amt=D(str(a)) / 2))
    return make_lines(spark, rows)


def test_placement_status(spark):
    got = {
        (r.customer, r.region): (r.revenue_status, r.placement_cost, r.current_revenue, r.prior_revenue)
        for r in tfa_conversion_status(_placement_lines(spark), PERIODS).collect()
    }
    assert got[("GROW", "Texas")][0] == "Growing"
    assert got[("FLAT", "Texas")][0] == "Flat / Declining"
    assert got[("IDLE", "Texas")][0] == "No Revenue Yet"
    assert got[("FRESH", "Texas")][0] == "New Account"
    assert got[("SILENT", "Texas")][0] == "New Account"
    assert got[("NETZERO", "Texas")][0] == "Growing"
    assert got[("CREDIT", "Texas")][0] == "Growing"
    assert ("EDGE", "Texas") not in got
    assert got[("CENT", "Texas")][:2] == ("Flat / Declining", D("500"))
    assert got[("SPLIT", "Texas")] == ("Growing", D("1000"), D("400.00"), D("100.00"))
    assert got[("SPLIT", "South")][0] == "Growing" and got[("SPLIT", "South")][2] == D("400.00")
    assert not any(k[0] == "THIN" for k in got)
    assert got[(None, "Texas")] == ("New Account", D("950"), D("0.00"), D("0.00"))


def test_price_realization(spark):
    rows = [
        ("A", "P", 90, 60, 100), ("A", "Q", 110, 60, 100), ("B", "P", 160, 100, 200), ("B", "Q", 50, 30, None),
    ]
    lines = make_lines(
        spark,
        [dict(item_sn2=i, master2="M", parentname=a, sales_amt=s, cogs_amt=c, suggested_amt=g) for i, a, s, c, g in rows],
    )
    detail = realization_detail(lines, PERIODS).where("period_label = 'Current'")
    summary = detail.where("record_type = 'SUMMARY'").first()
    assert (summary.actual_revenue, summary.suggested_revenue, summary.actual_gp, summary.gp_opportunity) == (
        D("360.00"), D("400.00"), D("140.00"), D("40.00"))
    assert (summary.realization_pct, summary.actual_margin_pct, summary.suggested_margin_pct,
            summary.pct_revenue_left_on_table) == (D("90.00"), D("38.89"), D("45.00"), D("11.11"))
    products = detail.where("record_type = 'PRODUCT'").orderBy("rank_by_opportunity").collect()
    assert [(r.item_sn2, r.gp_opportunity) for r in products] == [("B", D("40.00")), ("A", D("0.00"))]
    customers = detail.where("record_type = 'CUSTOMER'").orderBy("rank_by_opportunity").collect()
    assert [(r.customer, r.gp_opportunity) for r in customers] == [("P", D("50.00")), ("Q", D("-10.00"))]


def test_null_cost_drops_line_from_gp_only(spark):
    lines = make_lines(spark, [dict(sales_amt=100, cogs_amt=60), dict(sales_amt=50, cogs_amt=None)])
    row = margin_history(lines, months=1, as_of="2026-02-15").first()
    assert (row.revenue, row.cogs, row.gp, row.blended_margin_pct) == (D("150.00"), D("60.00"), D("40.00"), D("26.67"))


def test_null_flag_is_blended_not_core(spark):
    lines = make_lines(spark, [dict(sales_amt=100, cogs_amt=50), dict(sales_amt=100, cogs_amt=90, is_service=None)])
    row = margin_history(lines, months=1, as_of="2026-02-15").first()
    assert (row.blended_margin_pct, row.core_margin_pct) == (D("30.00"), D("50.00"))


def test_history_window_has_no_upper_bound(spark):
    lines = make_lines(spark, [dict(period_month=m, sales_amt=1) for m in ("2025-07", "2025-08", "2026-05", "2026-09")])
    months = sorted(r.period_month for r in margin_history(lines, months=6, as_of="2026-02-15").collect())
    assert months == ["2025-08", "2026-05", "2026-09"]


def test_zero_revenue_month_has_null_margin(spark):
    lines = make_lines(spark, [dict(sales_amt=100, cogs_amt=50), dict(sales_amt=-100, cogs_amt=-50)])
    row = margin_history(lines, months=1, as_of="2026-02-15").first()
    assert row.blended_margin_pct is None and row.tfa_drag_pp is None


def test_profit_change_split_into_effects(spark):
    from margenta.plans.effects import price_cost_volume_effects
    from margenta.sources.periods import Periods

    before, now = dict(period_month="2026-05"), dict(period_month="2026-06")
    lines = make_lines(spark, [
        before | dict(item_sn2="A", sales_amt=100, cogs_amt=60, sales_qty=10),
        now | dict(item_sn2="A", sales_amt=150, cogs_amt=70, sales_qty=12),
        before | dict(item_sn2="B", sales_amt=9, cogs_amt=4),
        now | dict(item_sn2="C", sales_amt=8, cogs_amt=5),
        before | dict(item_sn2="D", sales_amt=8, cogs_amt=5, sales_qty=None),
        now | dict(item_sn2="D", sales_amt=9, cogs_amt=5),
    ])
    (row,) = price_cost_volume_effects(lines, Periods(current="2026-06", comparison="2026-05")).collect()
    assert list(map(int, row[1:])) == [48, 87, 30, 2, 8, 3, -5, 1]
