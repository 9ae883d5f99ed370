"""Line populations and exact margin measures.

Every report in the package builds on the same few definitions: which lines
are "core", how gross profit is formed, and how a ratio is rounded.  They are
defined once here so that the reports agree with each other.

All measures are plain Spark column expressions, so they stay inside
whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 2)
WHOLE = DecimalType(38, 0)

# Ledger category that marks a tool placement line.
PLACEMENT_GL_CODE = "FASTENER TOOLS"

# Net tool GP must fall strictly below minus this amount for a placement to be large.
LARGE_PLACEMENT_LOSS = 500


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_false(c: str | Column) -> Column:
    """True only for a definite false; a null flag is neither true nor false."""
    return F.coalesce(_col(c) == F.lit(False), F.lit(False))


def is_true(c: str | Column) -> Column:
    """True only for a definite true."""
    return F.coalesce(_col(c) == F.lit(True), F.lit(False))


def core_line() -> Column:
    """Core lines: not a tool agreement, not service, not a period crossover."""
    return is_false("is_tfa") & is_false("is_service") & is_false("is_period_crossover")


def account_line() -> Column:
    """Lines of the account history: no tool-agreement or service line; crossovers stay."""
    return is_false("is_tfa") & is_false("is_service")


def tfa_line() -> Column:
    return is_true("is_tfa")


def placement_line() -> Column:
    """Tool-placement lines: tool-agreement lines booked to the placement ledger category."""
    return is_true("is_tfa") & (F.col("gl_code") == F.lit(PLACEMENT_GL_CODE))


def line_gp() -> Column:
    """Gross profit of one line; null when either side is null."""
    return F.col("sales_amt") - F.col("cogs_amt")


def sum_money(c: str | Column) -> Column:
    """Sum of a money column as DECIMAL(38,2); null when every value is null."""
    return F.sum(_col(c)).cast(MONEY)


def sum_where(cond: Column, c: str | Column) -> Column:
    """Conditional sum where lines outside the subset add 0."""
    return F.sum(F.when(cond, _col(c)).otherwise(F.lit(Decimal("0")))).cast(MONEY)


def sum_only(cond: Column, c: str | Column) -> Column:
    """Sum over the subset only; null when the subset is empty."""
    return F.sum(F.when(cond, _col(c))).cast(MONEY)


def count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _unscaled(c: Column, scale: int) -> Column:
    """The integer c * 10^scale as DECIMAL(38,0); exact for values with that many places."""
    if scale == 0:
        return c.cast(WHOLE)
    return (c.cast(DecimalType(38, scale)) * F.lit(Decimal(10) ** scale)).cast(WHOLE)


def round_ratio(
    num: str | Column,
    den: str | Column,
    places: int = 2,
    *,
    num_scale: int = 2,
    den_scale: int = 2,
    factor: int = 1,
) -> Column:
    """factor * num / den rounded half away from zero to ``places``, exactly.

    Null when ``den`` is 0 or null, or ``num`` is null.  Decimal division in
    Spark first narrows the quotient to six places, so rounding it again can
    be off by one unit at the last place.  Here both sides become integers and
    the rounding is an integer division:
    ``q = (2|n| + |d|) div (2|d|)``, with the sign restored afterwards.
    ``num_scale`` and ``den_scale`` are the decimal places the inputs carry.
    """
    n = _unscaled(_col(num), num_scale) * F.lit(Decimal(factor) * Decimal(10) ** (den_scale + places))
    d = _unscaled(_col(den), den_scale) * F.lit(Decimal(10) ** num_scale)
    n = n.cast(WHOLE)
    d = d.cast(WHOLE)
    x = (F.abs(n) * F.lit(Decimal(2)) + F.abs(d)).cast(WHOLE)
    y = F.nullif((F.abs(d) * F.lit(Decimal(2))).cast(WHOLE), F.lit(Decimal(0)).cast(WHOLE))
    q = ((x - x % y) / y).cast(WHOLE)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return (signed / F.lit(Decimal(10) ** places)).cast(DecimalType(38, places))


def pct(num: str | Column, den: str | Column, *, num_scale: int = 2, den_scale: int = 2) -> Column:
    """100 * num / den to 2 places, half away from zero; null when den is 0 or null."""
    return round_ratio(num, den, 2, num_scale=num_scale, den_scale=den_scale, factor=100)


def per_day(amount: str | Column, days: str | Column, places: int = 2) -> Column:
    """A money amount divided by a day count, rounded half away from zero."""
    return round_ratio(amount, days, places, num_scale=2, den_scale=0)


def round_money(c: str | Column, places: int = 0) -> Column:
    """Round a decimal half away from zero (Spark's ``round`` on decimals is HALF_UP)."""
    return F.round(_col(c), places).cast(DecimalType(38, places))


def safe_div(num: str | Column, den: str | Column, factor: float = 1.0) -> Column:
    """Unrounded factor * num / den as DOUBLE; null when den is 0 or null."""
    d = F.nullif(_col(den).cast("double"), F.lit(0.0))
    return _col(num).cast("double") * F.lit(float(factor)) / d


def like_pattern(text: str | None) -> str | None:
    """The case-folded pattern '%' + text + '%' in which % and _ stay wildcards.

    A backslash is an ordinary character, so it is doubled for Spark's LIKE,
    whose escape character is the backslash.
    """
    if text is None:
        return None
    return "%" + text.upper().replace("\\", "\\\\") + "%"


def like_pattern_col(text: Column) -> Column:
    """Column form of :func:`like_pattern`, for patterns taken from data."""
    return F.concat(F.lit("%"), F.replace(F.upper(text), F.lit("\\"), F.lit("\\\\")), F.lit("%"))


def matches(c: str | Column, pattern: str | Column) -> Column:
    """Upper-cased column matched against an already upper-cased pattern; null never matches."""
    p = F.lit(pattern) if isinstance(pattern, str) else pattern
    return F.coalesce(F.like(F.upper(_col(c)), p), F.lit(False))


def equals_ignore_case(c: str | Column, value: str) -> Column:
    """Case-insensitive equality without trimming; a null column never matches."""
    return F.coalesce(F.upper(_col(c)) == F.upper(F.lit(value)), F.lit(False))
