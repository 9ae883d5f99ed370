"""Cheap summaries over the full history: distinct counts, quantiles and heavy hitters.

Distinct counts use HyperLogLog++ sketches and quantiles use Greenwald-Khanna
summaries; both merge partial results from every task, so memory per group
is bounded no matter how many lines a group holds.  Heavy hitters are exact:
a hash aggregate per (month, item) is already bounded and spills to disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from margenta.functions.measures import MONEY, core_line, sum_money
from margenta.sources.tables import read_lines

# Relative standard deviation of the distinct-count sketches (about 1%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most lines / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_products(lines: DataFrame, precision: int = 12) -> DataFrame:
    """Estimated distinct item groups per account and month, with the exact line count.

    Most accounts buy few items a month, so the sketches are of the kind that
    starts as a short list and grows to at most ``2 ** precision`` registers.
    """
    return (
        lines.where(F.col("parentname").isNotNull())
        .groupBy("parentname", "period_month")
        .agg(
            F.count(F.lit(1)).cast(LongType()).alias("lines"),
            F.hll_sketch_estimate(F.hll_sketch_agg("item_sn2", precision)).cast(LongType()).alias("est_products"),
        )
    )


def approx_active_accounts(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying accounts per region and month, with exact lines and revenue."""
    return lines.groupBy(F.col("price_branch_region").alias("region"), "period_month").agg(
        F.count(F.lit(1)).cast(LongType()).alias("lines"),
        sum_money("sales_amt").alias("revenue"),
        F.approx_count_distinct("parentname", rsd).cast(LongType()).alias("est_accounts"),
    )


def line_margin() -> F.Column:
    """Margin of one line in percent, as a double."""
    return (F.col("sales_amt") - F.col("cogs_amt")).cast("double") * 100.0 / F.col("sales_amt").cast("double")


def approx_margin_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of line margin per channel and month."""
    src = lines.where(core_line() & (F.col("sales_amt") > 0) & F.col("cogs_amt").isNotNull())
    q = F.percentile_approx(line_margin(), [0.1, 0.5, 0.9], accuracy)
    return (
        src.groupBy("period_month", F.col("customer_type").alias("channel"))
        .agg(F.count(F.lit(1)).cast(LongType()).alias("lines"), q.alias("_q"))
        .select("period_month", "channel", "lines", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                F.col("_q")[2].alias("p90"))
    )


def approx_top_items(lines: DataFrame, min_share_pct: int = 1) -> DataFrame:
    """Item groups with at least ``min_share_pct`` percent of the month's core revenue from positive lines."""
    src = lines.where(core_line() & (F.col("sales_amt") > 0) & F.col("item_sn2").isNotNull())
    items = src.groupBy("period_month", "item_sn2").agg(F.sum("sales_amt").alias("_rev"))
    months = items.groupBy("period_month").agg(F.sum("_rev").cast(MONEY).alias("month_revenue"))
    return (
        items.join(months, "period_month")
        .where(F.col("_rev") * F.lit(100) >= F.col("month_revenue") * F.lit(min_share_pct))
        .select("period_month", "item_sn2", F.col("_rev").cast("double").alias("est_revenue"), "month_revenue")
    )


def price_outlier_lines(lines: DataFrame, high: float = 1.5, low: float = 0.5) -> DataFrame:
    """Core lines priced far from their item's lower-median unit price in that month.

    The lower median is the value at position ceil(n/2).  Lines are counted per
    price first, and the running counts of an item's prices lead to it, in a window that can spill.
    """
    cand = lines.where(
        core_line() & F.col("item_sn2").isNotNull() & (F.col("sales_amt") > 0) & (F.col("sales_qty") > 0)
    ).withColumn("unit_price", F.col("sales_amt").cast("double") / F.col("sales_qty").cast("double"))
    item = Window.partitionBy("item_sn2", "period_month")
    upto = F.sum("_n").over(item.orderBy("unit_price").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    medians = (
        cand.groupBy("item_sn2", "period_month", "unit_price")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select("item_sn2", "period_month", F.col("unit_price").alias("median_unit_price"), "_n", upto.alias("_upto"),
                F.ceil(F.sum("_n").over(item) / 2).alias("_middle"))
        .where((F.col("_upto") >= F.col("_middle")) & (F.col("_upto") - F.col("_n") < F.col("_middle")))
        .select("item_sn2", "period_month", "median_unit_price")
    )
    flagged = cand.join(medians, ["item_sn2", "period_month"]).where(
        (F.col("unit_price") > F.col("median_unit_price") * high) | (F.col("unit_price") < F.col("median_unit_price") * low)
    )
    return flagged.select(
        "line_id",
        "period_month",
        "item_sn2",
        "parentname",
        "unit_price",
        "median_unit_price",
        (F.lit(100.0) * (F.col("unit_price") - F.col("median_unit_price")) / F.col("median_unit_price")).alias(
            "deviation_pct"
        ),
    )


def approx_distinct_products_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_products(read_lines(spark, tables_dir))


def approx_active_accounts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_active_accounts(read_lines(spark, tables_dir))


def approx_margin_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_margin_quantiles(read_lines(spark, tables_dir))


def approx_top_items_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_items(read_lines(spark, tables_dir))


def price_outlier_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return price_outlier_lines(read_lines(spark, tables_dir))


# DuckDB statements for the exact parts (heavy hitters and price outliers).
APPROX_TOP_ITEMS_SQL = """
WITH i AS (SELECT period_month, item_sn2, sum(sales_amt) AS rev FROM margin_lines
           WHERE is_tfa IS FALSE AND is_service IS FALSE AND is_period_crossover IS FALSE AND sales_amt > 0
             AND item_sn2 IS NOT NULL GROUP BY ALL),
m AS (SELECT period_month, sum(rev) AS total FROM i GROUP BY ALL)
SELECT i.period_month, item_sn2, CAST(rev AS DOUBLE) AS est_revenue, CAST(total AS DECIMAL(38,2)) AS month_revenue
FROM i JOIN m ON i.period_month = m.period_month WHERE rev * 100 >= total
"""

PRICE_OUTLIER_LINES_SQL = """
WITH c AS (SELECT line_id, period_month, item_sn2, parentname, CAST(sales_amt AS DOUBLE) / CAST(sales_qty AS DOUBLE) AS unit_price
           FROM margin_lines WHERE is_tfa IS FALSE AND is_service IS FALSE AND is_period_crossover IS FALSE
             AND item_sn2 IS NOT NULL AND sales_amt > 0 AND sales_qty > 0),
r AS (SELECT item_sn2, period_month, unit_price, row_number() OVER (PARTITION BY item_sn2, period_month ORDER BY unit_price) AS k,
             count(*) OVER (PARTITION BY item_sn2, period_month) AS n FROM c),
m AS (SELECT item_sn2, period_month, unit_price AS median_unit_price FROM r WHERE k = CAST(ceil(n / 2.0) AS BIGINT))
SELECT line_id, c.period_month, c.item_sn2, parentname, unit_price, median_unit_price,
       100.0 * (unit_price - median_unit_price) / median_unit_price AS deviation_pct
FROM c JOIN m ON c.item_sn2 = m.item_sn2 AND c.period_month = m.period_month
WHERE unit_price > median_unit_price * 1.5 OR unit_price < median_unit_price * 0.5
"""
