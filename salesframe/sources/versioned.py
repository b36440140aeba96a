"""Tables published together as one version under a root folder.

Parquet has no multi-table transaction, so a set of tables is written under a
new version folder and becomes visible only when a commit record for that
version is written afterwards::

    <root>/versions/<version>/<table>/     table data
    <root>/_commits/version=<version>/     one-row commit record, written last

Readers resolve the newest committed version. A failed or stopped write leaves
no commit record, so the previous version stays the one that is read. Writers
must not run concurrently on one root.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesframe.sources.files import read_parquet


class VersionedTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def table_path(self, version: str, name: str) -> str:
        return f"{self.root}/versions/{version}/{name}"

    def current_version(self) -> str | None:
        """The newest committed version, or None before the first commit."""
        try:
            return read_parquet(self.spark, self._commits).agg(F.max("version")).first()[0]
        except FileNotFoundError:
            return None

    def read(self, name: str, version: str | None = None) -> DataFrame:
        version = version or self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(self.table_path(version, name))

    def new_version(self) -> str:
        return f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"

    def stage(self, version: str, tables: dict[str, DataFrame]) -> None:
        """Write tables (in the given order, parents first) under the new ``version`` without committing."""
        for name, df in tables.items():
            df.write.mode("errorifexists").parquet(self.table_path(version, name))

    def commit(self, version: str, tables: list[str]) -> None:
        record = self.spark.createDataFrame(
            [(version, ",".join(tables))], "version string, tables string")
        record.write.mode("append").partitionBy("version").parquet(self._commits)

    def publish(self, tables: dict[str, DataFrame]) -> str:
        """Stage and commit ``tables`` as a new version; returns the version."""
        version = self.new_version()
        self.stage(version, tables)
        self.commit(version, list(tables))
        return version
