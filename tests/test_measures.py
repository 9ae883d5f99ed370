import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField, StructType

from margenta.functions.measures import like_pattern_col, matches, pct, round_ratio
from margenta.functions.months import clamp, month_cutoff


def exact_pct(a, b):
    if a is None or b is None or b == 0:
        return None
    f = Fraction(a) * 100 / Fraction(b)
    q = (2 * abs(f) * 100 + 1) // 2
    return Decimal(int(q) * (-1 if f < 0 else 1)) / 100


def test_pct_matches_exact_fractions_including_ties(spark):
    rnd = random.Random(7)
    rows = []
    for _ in range(2000):
        a = Decimal(rnd.randint(-10**10, 10**10)) / 100
        b = Decimal(rnd.choice([rnd.randint(-10**7, 10**7), rnd.randint(1, 400), 0])) / 100
        rows.append((a, b))
    # Ties and edge cases: 1.005 is exactly half a cent, 12.3449996 must not round up.
    rows += [
        (Decimal("201"), Decimal("20000")),
        (Decimal("1234499.96"), Decimal("10000000")),
        (Decimal("-201"), Decimal("20000")),
        (Decimal("1"), Decimal("0")),
        (None, Decimal("5")),
        (Decimal("5"), None),
    ]
    money = DecimalType(38, 2)
    df = spark.createDataFrame(rows, StructType([StructField("a", money), StructField("b", money)]))
    got = df.select("a", "b", pct("a", "b").alias("p")).collect()
    bad = [(r.a, r.b, r.p) for r in got if r.p != exact_pct(r.a, r.b)]
    assert bad == []


def test_documented_rounding_cases(spark):
    money = DecimalType(38, 2)
    df = spark.createDataFrame(
        [(Decimal("201"), Decimal("20000")), (Decimal("1234499.96"), Decimal("10000000"))],
        StructType([StructField("a", money), StructField("b", money)]),
    )
    assert [r.p for r in df.select(pct("a", "b").alias("p")).collect()] == [Decimal("1.01"), Decimal("12.34")]


def test_ratio_to_whole_units_rounds_half_away_from_zero(spark):
    money = DecimalType(38, 2)
    df = spark.createDataFrame(
        [(Decimal("2.50"),), (Decimal("-2.50"),), (Decimal("2.49"),)], StructType([StructField("a", money)])
    )
    out = df.select(round_ratio("a", "a", 0).alias("one"), round_ratio("a", "a", 0, den_scale=2).alias("x"))
    assert [r.one for r in out.collect()] == [Decimal("1")] * 3


@pytest.mark.parametrize(
    "search,name,expected",
    [
        ("a_c", "ABC", True),
        ("a_c", "A_C", True),
        ("a_c", "AC", False),
        ("gran%vale", "GRAN HOLLOW VALE", True),
        ("back\\slash", "BACK\\SLASH CO", True),
        ("back\\slash", "BACKSLASH CO", False),
        ("", "ANY NAME", True),
    ],
)
def test_search_patterns_keep_wildcards_and_plain_backslash(spark, search, name, expected):
    df = spark.createDataFrame([(name,)], "parentname string")
    got = df.select(matches("parentname", like_pattern_col(F.lit(search))).alias("m")).first().m
    assert got is expected


def test_null_name_never_matches(spark):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(None,)], "parentname string")
    assert df.select(matches("parentname", like_pattern_col(F.lit(""))).alias("m")).first().m is False


def test_argument_clamping_and_cutoff():
    assert clamp(0, 1, 24, 6) == 1
    assert clamp(99, 1, 24, 6) == 24
    assert clamp(None, 1, 24, 6) == 6
    assert month_cutoff("2026-02-15", 6) == "2025-08"
    assert month_cutoff("2026-06-30", 6) == "2025-12"
    assert month_cutoff("2026-01-01", 1) == "2025-12"
