"""Building small sales-line tables for tests; every value is made up for the test."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from margenta.sources import schema

DEFAULTS = {
    "line_id": 1,
    "period_month": "2026-02",
    "parentname": "ACME SUPPLY",
    "customer_type": "INDUSTRIAL",
    "customer_subtype": "MRO",
    "customer_tier": "A",
    "price_branch_region": "Texas",
    "item_sn2": "AB12345",
    "item_name": "HEX BOLT 1/2 IN",
    "master2": "BOLTS",
    "gl_code": "FASTENERS",
    "sales_amt": Decimal("0"),
    "cogs_amt": Decimal("0"),
    "sales_qty": Decimal("1"),
    "is_tfa": False,
    "is_service": False,
    "is_period_crossover": False,
    "txn_date": None,
    "suggested_amt": None,
    "loaded_at": dt.datetime(2026, 3, 1, 6, 0),
}


def _money(v):
    return None if v is None else Decimal(str(v))


def make_lines(spark, rows: list[dict]):
    """A typed sales-line DataFrame; unnamed columns take the defaults above."""
    out = []
    for i, r in enumerate(rows):
        row = dict(DEFAULTS)
        row["line_id"] = i + 1
        row.update(r)  # an explicit line_id keeps repeated ids
        if row["txn_date"] is None and "txn_date" not in r:
            row["txn_date"] = dt.date.fromisoformat(row["period_month"] + "-01")
        if isinstance(row["txn_date"], str):
            row["txn_date"] = dt.date.fromisoformat(row["txn_date"])
        for c in ("sales_amt", "cogs_amt", "sales_qty", "suggested_amt"):
            row[c] = _money(row[c])
        out.append(tuple(row[c] for c in schema.LINE_COLUMNS))
    return spark.createDataFrame(out, schema.MARGIN_LINES)
