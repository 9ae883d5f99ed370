"""Account lifecycle and profile reports.

Accounts are parent names exactly as stored.  Every report first reduces the
lines to one row per account and month (or account and attribute value), so
the windows that follow see a few rows per account even for the largest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from margenta.functions import sql_text as sql
from margenta.functions.measures import MONEY, core_line, sum_money, sum_where
from margenta.functions.months import month_index, month_text, well_formed
from margenta.plans.common import write_table
from margenta.sources.tables import read_lines


def account_tenure(lines: DataFrame) -> DataFrame:
    """First and last month, months active, and lifetime revenue per account."""
    sums = (
        lines.where(F.col("parentname").isNotNull() & well_formed())
        .groupBy("parentname")
        .agg(
            F.min("period_month").alias("first_month"),
            F.max("period_month").alias("last_month"),
            F.count_distinct("period_month").alias("active_months"),
            F.count(F.lit(1)).alias("lines"),
            sum_money("sales_amt").alias("revenue"),
            sum_where(core_line(), "sales_amt").alias("core_revenue"),
        )
    )
    return sums.select(
        "parentname",
        "first_month",
        "last_month",
        F.col("active_months").cast(LongType()),
        F.col("lines").cast(LongType()),
        "revenue",
        "core_revenue",
    )


def account_status_changes(lines: DataFrame) -> DataFrame:
    """Monthly counts of new, retained, returning and lost buying accounts.

    An account is active in a month when it has a core line there.  Each
    active account-month looks at the account's previous active month (a
    window over that account's few monthly rows); an account is lost in the
    month after an active month that is not followed by an active month.
    """
    months = (
        lines.where(well_formed()).select("period_month").distinct().select(month_index().alias("_idx"))
    )
    active = (
        lines.where(core_line() & F.col("parentname").isNotNull() & well_formed())
        .groupBy("parentname", "period_month")
        .agg(F.sum("sales_amt").alias("_rev"))
        .withColumn("_idx", month_index())
    )
    w = Window.partitionBy("parentname").orderBy("_idx")
    flagged = active.withColumn("_prev", F.lag("_idx").over(w)).withColumn("_next", F.lead("_idx").over(w))
    statuses = flagged.select(
        "_idx",
        F.when(F.col("_prev").isNull(), F.lit("new"))
        .when(F.col("_prev") == F.col("_idx") - 1, F.lit("retained"))
        .otherwise(F.lit("returning"))
        .alias("status"),
        "parentname",
        "_rev",
    )
    lost = (
        flagged.where(F.col("_next").isNull() | (F.col("_next") != F.col("_idx") + 1))
        .select((F.col("_idx") + 1).alias("_idx"), F.lit("lost").alias("status"), "parentname", "_rev")
        .join(months, "_idx", "left_semi")
    )
    return (
        statuses.unionByName(lost)
        .groupBy("_idx", "status")
        .agg(F.count(F.lit(1)).alias("accounts"), F.sum("_rev").cast(MONEY).alias("core_revenue"))
        .select(month_text("_idx").alias("period_month"), "status", F.col("accounts").cast(LongType()), "core_revenue")
    )


ATTRIBUTES = ["customer_type", "customer_subtype", "customer_tier", "price_branch_region"]


def account_attribute_spread(lines: DataFrame) -> DataFrame:
    """Accounts booked under more than one channel, subgroup, tier or region.

    Lines are first reduced to distinct attribute combinations per account, so
    the distinct counts run over a few rows per account.
    """
    combos = (
        lines.where(F.col("parentname").isNotNull())
        .groupBy("parentname", *ATTRIBUTES)
        .agg(F.count(F.lit(1)).alias("_lines"))
    )
    spread = combos.groupBy("parentname").agg(
        F.count_distinct("customer_type").alias("channels"),
        F.count_distinct("customer_subtype").alias("subgroups"),
        F.count_distinct("customer_tier").alias("tiers"),
        F.count_distinct("price_branch_region").alias("regions"),
        F.sum("_lines").alias("lines"),
    )
    return spread.where(
        (F.col("channels") >= 2) | (F.col("subgroups") >= 2) | (F.col("tiers") >= 2) | (F.col("regions") >= 2)
    ).select(*[F.col(c).cast(LongType()) if c != "parentname" else F.col(c) for c in spread.columns])


def account_profile_latest(lines: DataFrame) -> DataFrame:
    """Channel, subgroup, tier and region of every account from its most recent line.

    Most recent means the greatest transaction date (a missing date is the
    oldest), then load time, then line id; rows tied on all three go to the
    smallest attributes with nulls last.  That order is encoded as one struct
    whose minimum is the wanted row, so a single aggregate (combined per task
    before the shuffle) finds it; no account's lines are sorted or joined back.
    """
    named = lines.where(F.col("parentname").isNotNull())
    oldest = F.lit(2**31)
    order = [
        F.coalesce(-F.unix_date("txn_date"), oldest).alias("_t"),
        (-F.unix_micros("loaded_at")).alias("_l"),
        (-F.col("line_id")).alias("_i"),
    ]
    for c in ATTRIBUTES:
        order += [F.col(c).isNull().alias(f"_{c}_null"), F.col(c).alias(f"_{c}")]
    best = named.groupBy("parentname").agg(
        F.min(F.struct(*order)).alias("_best"), F.max("txn_date").alias("last_txn_date")
    )
    return best.select(
        "parentname",
        F.col("_best._customer_type").alias("customer_type"),
        F.col("_best._customer_subtype").alias("customer_subtype"),
        F.col("_best._customer_tier").alias("customer_tier"),
        F.col("_best._price_branch_region").alias("region"),
        "last_txn_date",
    )


def tier_migration(lines: DataFrame) -> DataFrame:
    """Accounts whose tier changes from one month with lines to their next, with revenue on each side.

    An account's tier in a month is the tier of its most recent line there that
    has one; months without any tier are passed over (latest transaction date, then load time, then line id; ties to the
    smallest tier), found by one aggregate per account and month.
    The month-to-month comparison is a window over those few rows per account.
    """
    named = lines.where(F.col("parentname").isNotNull() & well_formed())
    order = F.struct(
        F.coalesce(-F.unix_date("txn_date"), F.lit(2**31)).alias("_t"),
        (-F.unix_micros("loaded_at")).alias("_l"),
        (-F.col("line_id")).alias("_i"),
        F.col("customer_tier").alias("tier"),
    )
    monthly = named.groupBy("parentname", "period_month").agg(
        F.min(F.when(F.col("customer_tier").isNotNull(), order)).alias("_latest"), sum_money("sales_amt").alias("revenue")
    ).where("_latest IS NOT NULL").select("parentname", "period_month", F.col("_latest.tier").alias("tier"), "revenue")
    w = Window.partitionBy("parentname").orderBy("period_month")
    paired = monthly.select(
        "parentname",
        F.lag("period_month").over(w).alias("previous_month"),
        "period_month",
        F.lag("tier").over(w).alias("previous_tier"),
        "tier",
        F.lag("revenue").over(w).alias("previous_revenue"),
        "revenue",
    )
    return paired.where(F.col("previous_month").isNotNull() & ~F.col("tier").eqNullSafe(F.col("previous_tier")))


def tier_migration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tier_migration(read_lines(spark, tables_dir))


def account_profile_latest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the latest account profiles as a table."""
    return write_table(spark, account_profile_latest(read_lines(spark, tables_dir)), "account_profile")


def account_tenure_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_tenure(read_lines(spark, tables_dir))


def account_status_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_status_changes(read_lines(spark, tables_dir))


def account_attribute_spread_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return account_attribute_spread(read_lines(spark, tables_dir))


# DuckDB statements restating the reports above.
_IDX = "(CAST(substr(period_month, 1, 4) AS INT) * 12 + CAST(substr(period_month, 6, 2) AS INT) - 1)"

ACCOUNT_TENURE_SQL = f"""
SELECT parentname, min(period_month) AS first_month, max(period_month) AS last_month,
       count(DISTINCT period_month) AS active_months, count(*) AS lines, {sql.money('sum(sales_amt)')} AS revenue,
       {sql.money(f'sum(CASE WHEN {sql.CORE} THEN sales_amt ELSE 0 END)')} AS core_revenue
FROM margin_lines WHERE parentname IS NOT NULL AND {sql.WELL_FORMED} GROUP BY ALL
"""

ACCOUNT_STATUS_CHANGES_SQL = f"""
WITH months AS (SELECT DISTINCT {_IDX} AS idx FROM margin_lines WHERE {sql.WELL_FORMED}),
a AS (SELECT parentname, {_IDX} AS idx, sum(sales_amt) AS rev FROM margin_lines
      WHERE {sql.CORE} AND parentname IS NOT NULL AND {sql.WELL_FORMED} GROUP BY ALL),
s AS (SELECT a.idx, a.rev, CASE WHEN NOT EXISTS (SELECT 1 FROM a e WHERE e.parentname = a.parentname AND e.idx < a.idx) THEN 'new'
                            WHEN EXISTS (SELECT 1 FROM a e WHERE e.parentname = a.parentname AND e.idx = a.idx - 1) THEN 'retained'
                            ELSE 'returning' END AS status FROM a
      UNION ALL
      SELECT a.idx + 1, a.rev, 'lost' FROM a
      WHERE NOT EXISTS (SELECT 1 FROM a e WHERE e.parentname = a.parentname AND e.idx = a.idx + 1)
        AND a.idx + 1 IN (SELECT idx FROM months))
SELECT printf('%04d-%02d', idx // 12, idx % 12 + 1) AS period_month, status, count(*) AS accounts,
       {sql.money('sum(rev)')} AS core_revenue
FROM s GROUP BY ALL
"""

ACCOUNT_ATTRIBUTE_SPREAD_SQL = """
SELECT parentname, count(DISTINCT customer_type) AS channels, count(DISTINCT customer_subtype) AS subgroups,
       count(DISTINCT customer_tier) AS tiers, count(DISTINCT price_branch_region) AS regions, count(*) AS lines
FROM margin_lines WHERE parentname IS NOT NULL GROUP BY ALL
HAVING count(DISTINCT customer_type) >= 2 OR count(DISTINCT customer_subtype) >= 2
    OR count(DISTINCT customer_tier) >= 2 OR count(DISTINCT price_branch_region) >= 2
"""

ACCOUNT_PROFILE_LATEST_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY parentname ORDER BY txn_date DESC NULLS LAST, loaded_at DESC,
                  line_id DESC, customer_type ASC NULLS LAST, customer_subtype ASC NULLS LAST,
                  customer_tier ASC NULLS LAST, price_branch_region ASC NULLS LAST) AS rk,
                  max(txn_date) OVER (PARTITION BY parentname) AS last_txn_date
           FROM margin_lines WHERE parentname IS NOT NULL)
SELECT parentname, customer_type, customer_subtype, customer_tier, price_branch_region AS region, last_txn_date
FROM r WHERE rk = 1
"""

TIER_MIGRATION_SQL = f"""
WITH r AS (SELECT parentname, period_month, customer_tier, sales_amt,
                  row_number() OVER (PARTITION BY parentname, period_month ORDER BY customer_tier IS NULL, txn_date DESC NULLS LAST,
                                     loaded_at DESC, line_id DESC, customer_tier ASC) AS rk
           FROM margin_lines WHERE parentname IS NOT NULL AND {sql.WELL_FORMED}),
m AS (SELECT parentname, period_month, max(customer_tier) FILTER (WHERE rk = 1) AS tier,
             {sql.money('sum(sales_amt)')} AS revenue FROM r GROUP BY ALL HAVING count(customer_tier) > 0),
p AS (SELECT parentname, lag(period_month) OVER w AS previous_month, period_month, lag(tier) OVER w AS previous_tier,
             tier, lag(revenue) OVER w AS previous_revenue, revenue
      FROM m WINDOW w AS (PARTITION BY parentname ORDER BY period_month))
SELECT * FROM p WHERE previous_month IS NOT NULL AND tier IS DISTINCT FROM previous_tier
"""
