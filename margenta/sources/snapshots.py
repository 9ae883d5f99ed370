"""Stored tables whose versions are published by one small record, written last.

Every step writes its data into fresh folders and then one record naming all
folders that make up the new version.  Readers follow the latest record, so a
stop before it leaves the old version in force, with nothing half written.
One writer at a time may publish to a root.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

RECORD = "version long, facts map<string,string>, folders map<string,string>"


@dataclass(frozen=True)
class Version:
    """``folders`` maps ``table/part`` to the part's folder; ``facts`` are what the writer wants to know next time."""

    number: int = 0
    facts: dict[str, str] = field(default_factory=dict)
    folders: dict[str, str] = field(default_factory=dict)


class Snapshots:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def versions(self) -> list[Version]:
        """All published versions, oldest first."""
        try:
            records = self.spark.read.schema(RECORD).json(f"{self.root}/records/*").orderBy("version").collect()
        except AnalysisException as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
            return []
        return [Version(r.version, r.facts or {}, r.folders or {}) for r in records]

    def latest(self) -> Version:
        """The version in force; number 0, without any part, if none was published."""
        return max(self.versions(), key=lambda v: v.number, default=Version())

    def read(self, version: Version, table: str, schema: StructType) -> DataFrame:
        """All parts of a table as of a version."""
        folders = [f for part, f in version.folders.items() if part.partition("/")[0] == table]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders).select(*schema.fieldNames())

    def write(self, df: DataFrame, table: str, *partition_by: str) -> str:
        """Write data into a fresh folder; it counts once a published version names the folder."""
        folder = f"{self.root}/data/{table}/{uuid.uuid4().hex}"
        df.write.partitionBy(*partition_by).parquet(folder)
        return folder

    def publish(self, version: Version) -> None:
        """Put a version in force; fails if its number was published before."""
        row = [(version.number, version.facts, version.folders)]
        record = self.spark.createDataFrame(row, RECORD).coalesce(1)
        record.write.mode("errorifexists").json(f"{self.root}/records/{version.number:010d}")
