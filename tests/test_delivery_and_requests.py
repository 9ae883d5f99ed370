"""JSON records and resolved request arguments on small inputs built here (values made up for the test)."""

import datetime as dt
import json
from decimal import Decimal
from pyspark.sql.types import DateType, DecimalType, LongType, StringType, StructField, StructType, TimestampType
from margenta.plans.tools import tfa_analysis_job
from margenta.sources import schema
from margenta.sources.json_sink import json_records


def test_json_records_keep_exact_decimals_and_nulls(spark):
    report = spark.createDataFrame(
        [("2026-06", 3, Decimal("1234.50"), None, dt.date(2026, 6, 1), dt.datetime(2026, 6, 30, 6, 5, 4), 'Ø ½\\"')],
        StructType([
            StructField("period_month", StringType()),
            StructField("row_count", LongType()),
            StructField("revenue", DecimalType(38, 2)),
            StructField("margin_pct", DecimalType(38, 2)),
            StructField("txn_date", DateType()),
            StructField("loaded_at", TimestampType()),
            StructField("item_name", StringType()),
        ]),
    )
    record = json_records(report).first().record
    assert list(json.loads(record)) == ["PERIOD_MONTH", "ROW_COUNT", "REVENUE", "MARGIN_PCT", "TXN_DATE", "LOADED_AT", "ITEM_NAME"]
    assert json.loads(record) == {
        "PERIOD_MONTH": "2026-06", "ROW_COUNT": 3, "REVENUE": "1234.50", "MARGIN_PCT": None,
        "TXN_DATE": "2026-06-01", "LOADED_AT": "2026-06-30 06:05:04", "ITEM_NAME": 'Ø ½\\"',
    }


def _requests(spark, rows):
    at = dt.datetime(2026, 6, 15, 23, 30)
    full = []
    for i, r in enumerate(rows):
        base = dict(request_id=i + 1, requested_at=at, report=None, account_name=None, product_search=None,
                    channel=None, region=None, period_month=None, months=None, row_limit=None)
        base.update(r)
        full.append(tuple(base[f.name] for f in schema.REPORT_REQUESTS.fields))
    return spark.createDataFrame(full, schema.REPORT_REQUESTS)
