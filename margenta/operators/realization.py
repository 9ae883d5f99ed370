"""Price realization: actual revenue against revenue at the suggested price.

Only core lines with positive sales and a positive suggested value take part,
so every line has both prices.  The opportunity is net: over-pricing on one
line offsets a discount on another.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from margenta.functions.measures import MONEY, core_line, line_gp, pct, sum_money
from margenta.sources.periods import Periods, with_labels

PRODUCT_KEYS = ["item_sn2", "master2"]
CUSTOMER_KEYS = ["parentname", "customer_type", "customer_tier", "price_branch_region"]


def realization_lines(lines: DataFrame) -> DataFrame:
    return lines.where(core_line() & (F.col("sales_amt") > 0) & (F.col("suggested_amt") > 0))


def realization_sums() -> list[Column]:
    return [
        sum_money("sales_amt").alias("actual_revenue"),
        sum_money("suggested_amt").alias("suggested_revenue"),
        sum_money(line_gp()).alias("actual_gp"),
    ]


def realization_ratios() -> list[Column]:
    opportunity = (F.col("suggested_revenue") - F.col("actual_revenue")).cast(MONEY)
    return [
        "actual_revenue",
        "suggested_revenue",
        "actual_gp",
        opportunity.alias("gp_opportunity"),
        pct("actual_revenue", "suggested_revenue").alias("realization_pct"),
        pct("actual_gp", "actual_revenue").alias("actual_margin_pct"),
        pct((F.col("actual_gp") + opportunity), "suggested_revenue").alias("suggested_margin_pct"),
        pct(opportunity, "actual_revenue").alias("pct_revenue_left_on_table"),
    ]


def _ranked(grouped: DataFrame, keys: list[str], top_n: int) -> DataFrame:
    order = [F.col("gp_opportunity").desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]
    w = Window.partitionBy("period_month").orderBy(*order)
    return grouped.withColumn("rank_by_opportunity", F.row_number().over(w)).where(
        F.col("rank_by_opportunity") <= top_n
    )


def realization_detail(lines: DataFrame, periods: Periods, top_n: int = 20) -> DataFrame:
    """SUMMARY, PRODUCT and CUSTOMER rows for both reporting months."""
    src = realization_lines(lines.where(periods.in_periods()))
    opportunity = (F.col("suggested_revenue") - F.col("actual_revenue")).cast(MONEY)

    summary = src.groupBy("period_month").agg(*realization_sums()).withColumn("record_type", F.lit("SUMMARY"))
    products = _ranked(
        src.groupBy("period_month", *PRODUCT_KEYS).agg(*realization_sums()).withColumn("gp_opportunity", opportunity),
        PRODUCT_KEYS,
        top_n,
    ).withColumn("record_type", F.lit("PRODUCT"))
    customers = _ranked(
        src.groupBy("period_month", *CUSTOMER_KEYS).agg(*realization_sums()).withColumn("gp_opportunity", opportunity),
        CUSTOMER_KEYS,
        top_n,
    ).withColumn("record_type", F.lit("CUSTOMER"))

    stacked = summary.unionByName(products.drop("gp_opportunity"), allowMissingColumns=True).unionByName(
        customers.drop("gp_opportunity"), allowMissingColumns=True
    )
    stacked = with_labels(stacked, periods)
    return stacked.select(
        "record_type",
        "period_label",
        "period_month",
        F.col("item_sn2").cast(StringType()),
        F.col("master2").cast(StringType()),
        F.col("parentname").cast(StringType()).alias("customer"),
        F.col("customer_type").cast(StringType()),
        F.col("customer_tier").cast(StringType()),
        F.col("price_branch_region").cast(StringType()).alias("region"),
        *realization_ratios(),
        F.col("rank_by_opportunity").cast(IntegerType()),
    )
