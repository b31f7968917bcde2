"""Write named tables and text files to a job's output directory, overwriting those from earlier runs."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from labelgrove.plans.concurrency import run_concurrently
from labelgrove.plans.lineage import shared_folder


@dataclass(frozen=True)
class Outputs:
    """Writes each output to a subdirectory of ``folder``, leaving its other contents untouched."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, folder: str | None) -> Outputs:
        """Create outputs under ``folder``, defaulting to a new directory accessible to every executor."""
        return cls(spark, folder or f"{shared_folder(spark)}/output-{uuid.uuid4().hex}")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back, so that downstream steps use the stored copy."""
        df.write.parquet(self.path(name), mode="overwrite")
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write independent tables concurrently."""
        written_dfs = run_concurrently(
            self.spark, *[partial(self.write, name, df) for name, df in tables.items()]
        )
        return dict(zip(tables, written_dfs, strict=True))

    def write_text(self, name: str, lines_df: DataFrame) -> None:
        """Write ``line_text`` as UTF-8. Reading the part files in name order yields the lines in ``line_no`` order."""
        lines_df.orderBy("line_no").select("line_text").write.mode("overwrite").text(
            self.path(name)
        )
