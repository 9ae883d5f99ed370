"""Reading the input tables with their declared types.

A table is accepted when every declared column is present and its stored
type can be read as the declared type without losing a value.  Anything
else fails the read before a single row is processed.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
)

from margenta.session import table_path
from margenta.sources import schema


class SchemaMismatch(ValueError):
    """A declared column is missing or has a type that cannot be read losslessly."""


_INTEGRAL_RANK = {ByteType(): 1, ShortType(): 2, IntegerType(): 3, LongType(): 4}


def _lossless(stored: DataType, declared: DataType) -> bool:
    if stored == declared:
        return True
    if stored in _INTEGRAL_RANK and declared in _INTEGRAL_RANK:
        return _INTEGRAL_RANK[stored] <= _INTEGRAL_RANK[declared]
    if isinstance(stored, DecimalType) and isinstance(declared, DecimalType):
        return stored.scale <= declared.scale and (stored.precision - stored.scale) <= (
            declared.precision - declared.scale
        )
    if stored in _INTEGRAL_RANK and isinstance(declared, DecimalType):
        digits = {1: 3, 2: 5, 3: 10, 4: 19}[_INTEGRAL_RANK[stored]]
        return declared.precision - declared.scale >= digits
    return False


def conform(df: DataFrame, declared: StructType, table: str = "table") -> DataFrame:
    """Select the declared columns in order, widening types where that is lossless.

    Extra columns are ignored.  Columns whose stored type already matches are
    passed through untouched so that filters on them still reach the scan.
    """
    stored = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    out = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"{field.name} is missing")
            continue
        have = stored[field.name]
        if have == field.dataType:
            out.append(F.col(field.name))
        elif _lossless(have, field.dataType):
            out.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            problems.append(f"{field.name} is {have.simpleString()}, not {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(*out)


def check_files(spark: SparkSession, source: str, declared: StructType) -> None:
    """Raise :class:`SchemaMismatch` naming files of ``source`` without a declared column, or with another type for it.

    A folder is otherwise read by the schema of one of its files, and columns
    missing in others become null.  Only footers are read, several at a time.
    """
    paths = [r["path"] for r in spark.read.format("binaryFile").load(source).select("path").collect()]
    problems = []
    with ThreadPoolExecutor(16) as pool:
        for path, found in zip(paths, pool.map(lambda p: spark.read.parquet(p), paths)):
            folders = {part.partition("=")[0] for part in path.split("/") if "=" in part}
            missing = [f.name for f in declared.fields if f.name not in found.columns and f.name not in folders]
            if missing:
                problems.append(f"{path} lacks {', '.join(missing)}")
                continue
            try:
                conform(found, StructType([f for f in declared.fields if f.name in found.columns]), path)
            except SchemaMismatch as error:
                problems.append(str(error))
    if problems:
        raise SchemaMismatch("; ".join(problems[:20]))


def read_table(spark: SparkSession, path: str, declared: StructType, table: str) -> DataFrame:
    return conform(spark.read.parquet(path), declared, table)


def read_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sales-line fact table of a table folder, typed."""
    return read_table(spark, table_path(tables_dir, "margin_lines"), schema.MARGIN_LINES, "margin_lines")


def read_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "report_control"), schema.REPORT_CONTROL, "report_control")


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, "report_requests"), schema.REPORT_REQUESTS, "report_requests")
