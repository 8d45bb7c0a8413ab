"""Batch and streaming readers for the exported input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from poolstay.sources import schemas


@dataclass(frozen=True)
class Exports:
    """A read-only folder in which each table is a file or a directory named ``<name>.parquet``.

    ``files_per_batch`` sets ``maxFilesPerTrigger`` for streaming reads. If it is unset, each
    micro-batch includes all new files.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None
    substitutes: Mapping[str, DataFrame] = field(default_factory=dict)

    def substituting(self, **overrides: DataFrame) -> Self:
        """Return a copy that overrides the given tables in batch reads, for example with a subset of pools."""
        return replace(self, substitutes={**self.substitutes, **overrides})

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        if name in self.substitutes:
            return self.substitutes[name]
        return self.spark.read.schema(schemas.EXPORTS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream, oldest files first."""
        reader = self.spark.readStream.schema(schemas.EXPORTS[name])
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file stream source rejects a path to a single file but accepts a glob that matches it.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
