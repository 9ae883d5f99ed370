"""Typed schemas of the three input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

AMOUNT = DecimalType(18, 2)

MARGIN_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("period_month", StringType()),
        StructField("parentname", StringType()),
        StructField("customer_type", StringType()),
        StructField("customer_subtype", StringType()),
        StructField("customer_tier", StringType()),
        StructField("price_branch_region", StringType()),
        StructField("item_sn2", StringType()),
        StructField("item_name", StringType()),
        StructField("master2", StringType()),
        StructField("gl_code", StringType()),
        StructField("sales_amt", AMOUNT),
        StructField("cogs_amt", AMOUNT),
        StructField("sales_qty", AMOUNT),
        StructField("is_tfa", BooleanType()),
        StructField("is_service", BooleanType()),
        StructField("is_period_crossover", BooleanType()),
        StructField("txn_date", DateType()),
        StructField("suggested_amt", AMOUNT),
        StructField("loaded_at", TimestampType()),
    ]
)

REPORT_CONTROL = StructType(
    [
        StructField("current_period", StringType()),
        StructField("comparison_period", StringType()),
        StructField("report_recipients", StringType()),
        StructField("is_active", BooleanType()),
        StructField("send_on_weekends", BooleanType()),
        StructField("last_updated_at", TimestampNTZType()),
    ]
)

REPORT_REQUESTS = StructType(
    [
        StructField("request_id", LongType()),
        StructField("requested_at", TimestampType()),
        StructField("report", StringType()),
        StructField("account_name", StringType()),
        StructField("product_search", StringType()),
        StructField("channel", StringType()),
        StructField("region", StringType()),
        StructField("period_month", StringType()),
        StructField("months", IntegerType()),
        StructField("row_limit", IntegerType()),
    ]
)

LINE_COLUMNS = [f.name for f in MARGIN_LINES.fields]
