"""Report row order and single edge cases, on small tables built here (values made up for the test)."""

from decimal import Decimal

from lines import make_lines
from margenta.operators.segments import regional_margin
from margenta.plans import segments
from margenta.sources.periods import Periods

D = Decimal
PERIODS = Periods(current="2026-02", comparison="2026-01")


def _sorted(values, key, reverse=False):
    return values == sorted(values, key=key, reverse=reverse)


def test_only_exact_corporate_is_left_out(spark):
    lines = make_lines(spark, [dict(price_branch_region=r, sales_amt=10) for r in ("Corporate", "corporate", None)])
    regions = [r.region for r in segments.regional_performance(regional_margin(lines, PERIODS)).collect()]
    assert regions == ["corporate"]
