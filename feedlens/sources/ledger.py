"""Tables that several runs fill, with a ledger of the runs that finished.

Each run writes its rows to folders of its own and then enters itself in the ledger.
Readers see only rows of runs in the ledger.  So a run that stopped half-way adds
nothing, and the next one does its work again.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.sources.news_csv import path_exists

ENTRY = "run string, branch string, added bigint, error string, finished_at timestamp"


class Run:
    """One run over the tables in ``folder``.  A branch of a job fills one or more tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder, self.name = spark, folder, uuid.uuid4().hex

    def path(self, table: str, run: str | None = None) -> str:
        """Where a run, by default this one, keeps its rows of ``table``."""
        return f"{self.folder}/{table}/{run or self.name}"

    def entries(self) -> DataFrame:
        """The ledger: every finished or failed branch of every run."""
        path = f"{self.folder}/ledger"
        return self.spark.read.schema(ENTRY).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], ENTRY)

    def enter(self, branch: str, added: int = 0, error: str | None = None) -> None:
        """Close ``branch`` of this run: its rows count from now on, unless there was an ``error``."""
        row = (self.name, branch, added, error, dt.datetime.now(dt.timezone.utc))
        self.spark.createDataFrame([row], ENTRY).coalesce(1).write.mode("append").parquet(f"{self.folder}/ledger")

    def rows(self, branch: str, table: str, schema) -> DataFrame:
        """The rows of ``table`` from all runs that finished ``branch``."""
        runs = [r.run for r in self.entries().where((F.col("branch") == branch) & F.col("error").isNull()).select("run").collect()]
        paths = [p for p in (self.path(table, run) for run in runs) if path_exists(self.spark, p)]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
