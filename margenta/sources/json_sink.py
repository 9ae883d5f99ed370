"""JSON records of a report, for the chat client and downstream readers.

Each row becomes one JSON object whose keys are the report's column names in
upper case.  Decimals are written as strings holding the exact value with its
scale, dates as ``yyyy-MM-dd`` and timestamps as ``yyyy-MM-dd HH:mm:ss``;
null values stay as JSON nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, TimestampNTZType, TimestampType


def _json_value(name: str, data_type) -> Column:
    c = F.col(f"`{name}`")
    if isinstance(data_type, DecimalType):
        return c.cast("string")
    if isinstance(data_type, DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(data_type, (TimestampType, TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    return c


def json_records(report: DataFrame) -> DataFrame:
    """One row per report row with a single column ``record`` holding its JSON object."""
    fields = [_json_value(f.name, f.dataType).alias(f.name.upper()) for f in report.schema.fields]
    record = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    return report.select(record.alias("record"))


def write_json(records: DataFrame, folder: str) -> None:
    """Write the records as JSON lines, replacing what the folder held."""
    records.write.mode("overwrite").text(folder)
