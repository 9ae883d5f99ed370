"""SQL text fragments for DuckDB statements that restate a report independently.

The reports are Spark DataFrame plans; the statements built from these
fragments say the same thing in plain SQL, so that two engines can be
compared on the same tables.  The rounding fragment is exact: both sides
become integers and the quotient is rounded half away from zero.
"""

from __future__ import annotations

CORE = "(is_tfa IS FALSE AND is_service IS FALSE AND is_period_crossover IS FALSE)"
ACCOUNT = "(is_tfa IS FALSE AND is_service IS FALSE)"
TFA = "(is_tfa IS TRUE)"
PLACEMENT = "(is_tfa IS TRUE AND gl_code = 'FASTENER TOOLS')"
GP = "(sales_amt - cogs_amt)"
WELL_FORMED = "regexp_full_match(period_month, '[0-9]{4}-(0[1-9]|1[0-2])')"


def ratio(num: str, den: str, places: int = 2, num_scale: int = 2, den_scale: int = 2, factor: int = 1) -> str:
    """factor * num / den rounded half away from zero to ``places``; NULL for a zero divisor."""
    n = f"(CAST(({num}) * {10 ** num_scale} AS HUGEINT) * {factor * 10 ** (den_scale + places)})"
    d = f"(CAST(({den}) * {10 ** den_scale} AS HUGEINT) * {10 ** num_scale})"
    q = f"((2 * abs({n}) + abs({d})) // (2 * abs({d})))"
    value = f"(sign({n}) * sign({d}) * {q})"
    return (
        f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
        f"ELSE CAST(CAST({value} AS DECIMAL(38,0)) * CAST({10.0 ** -places:.{places}f} AS DECIMAL(38,{places})) "
        f"AS DECIMAL(38,{places})) END)"
        if places > 0
        else f"(CASE WHEN ({den}) IS NULL OR ({den}) = 0 OR ({num}) IS NULL THEN NULL "
        f"ELSE CAST({value} AS DECIMAL(38,0)) END)"
    )


def pct(num: str, den: str, num_scale: int = 2, den_scale: int = 2) -> str:
    return ratio(num, den, 2, num_scale, den_scale, 100)


def per_day(amount: str, days: str, places: int = 2) -> str:
    return ratio(amount, days, places, 2, 0, 1)


def money(expr: str) -> str:
    return f"CAST({expr} AS DECIMAL(38,2))"


def like(pattern_text: str) -> str:
    """Pattern '%' + text + '%' upper-cased, for a quoted SQL literal text."""
    return f"('%' || upper({pattern_text}) || '%')"


def quote(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"
