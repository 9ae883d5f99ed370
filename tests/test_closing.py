"""The ledger of month closes: against DuckDB, close by close, and with lines that arrive too late."""

import datetime as dt
import os
from string import Template

import pytest

import oracle
from lines import make_lines
from margenta.plans import closing
from margenta.sources.tables import read_lines


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("grace", [3, 0])
def test_ledger_matches_duckdb(spark, data_root, tmp_path, folder, grace):
    tables = os.path.join(data_root, folder)
    got = closing.month_close_ledger(spark, read_lines(spark, tables), f"{tmp_path}/books", grace)
    want = oracle.rows_of_duck(oracle.duck(tables), Template(closing.MONTH_CLOSE_LEDGER_SQL).substitute(grace=grace))
    assert oracle.diff(oracle.rows_of_spark(got), want) == ""


def test_closing_month_by_month_gives_the_same_ledger(spark, sf001, tmp_path):
    lines = read_lines(spark, sf001)
    for until in (dt.datetime(2025, 1, 4, 12), dt.datetime(2025, 1, 20), dt.datetime(2026, 2, 10), dt.datetime(2027, 1, 1)):
        steps = closing.month_close_ledger(spark, lines.where(lines.loaded_at < until), f"{tmp_path}/steps")
    whole = closing.month_close_ledger(spark, lines, f"{tmp_path}/whole")
    assert oracle.diff(oracle.rows_of_spark(steps), oracle.rows_of_spark(whole)) == ""


def test_late_restated_and_conflicting_lines(spark, tmp_path):
    day = dt.datetime
    first = [
        {"line_id": 1, "period_month": "2026-01", "sales_amt": 100, "cogs_amt": 60, "loaded_at": day(2026, 1, 20)},
        {"line_id": 2, "period_month": "2026-01", "sales_amt": 10, "cogs_amt": None, "loaded_at": day(2026, 2, 3, 23)},
        {"line_id": 3, "period_month": "2026-01", "sales_amt": 7, "cogs_amt": 0, "loaded_at": day(2026, 2, 4)},
    ]
    root = f"{tmp_path}/books"
    assert closing.month_close_ledger(spark, make_lines(spark, first[:2]), root).collect() == []
    one = closing.month_close_ledger(spark, make_lines(spark, first), root).collect()
    assert [tuple(map(str, r)) for r in one] == [("2026-01", "2026-01", "2", "110.00", "40.00", "110.00", "40.00", "110.00", "40.00")]
    # A line that should have been in January's close, a restatement, and two rows in conflict.
    later = first + [
        {"line_id": 4, "period_month": "2026-01", "sales_amt": 1, "cogs_amt": 0, "loaded_at": day(2026, 1, 10)},
        {"line_id": 1, "period_month": "2026-02", "sales_amt": 90, "cogs_amt": 60, "loaded_at": day(2026, 2, 10)},
        {"line_id": 2, "period_month": "2026-01", "sales_amt": 11, "loaded_at": day(2026, 2, 11)},
        {"line_id": 2, "period_month": "2026-01", "sales_amt": 12, "loaded_at": day(2026, 2, 11)},
        {"line_id": 5, "period_month": "2026-03", "loaded_at": day(2026, 3, 5)},
    ]
    two = closing.month_close_ledger(spark, make_lines(spark, later), root).orderBy("close_month", "period_month").collect()
    assert two[0] == one[0]
    assert [(r.close_month, r.period_month, r.lines, int(r.revenue), int(r.revenue_change)) for r in two[1:]] == [
        ("2026-02", "2026-01", 3, 18, -92), ("2026-02", "2026-02", 1, 90, 90)
    ]
    assert sorted(int(r.sales_amt) for r in closing.conflicting_rows(spark, root).collect()) == [11, 12]
    assert closing.month_close_ledger(spark, make_lines(spark, later), root).count() == 3
    assert closing.month_close_ledger(spark, make_lines(spark, []), f"{tmp_path}/none").collect() == []


def test_versions_of_lines_stay_narrow(spark):
    versions = closing.line_versions(make_lines(spark, [{"sales_amt": 1}]))
    assert {f.dataType.precision for f in versions.schema if f.dataType.typeName() == "decimal"} == {18}
