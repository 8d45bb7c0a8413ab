"""Session settings, shared scratch storage and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# On-chain data is mostly hex strings, which zstd compresses to just over half the size of Spark's default codec.
PARQUET_OPTIONS = {"compression": "zstd"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession with the recommended settings. Query results do not depend on them."""
    builder = SparkSession.builder.appName("poolstay").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if configured_dir is None and context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="poolstay-"))
    return configured_dir or context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subdirectory of the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage, so that the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialise_as_parquet(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet so that the optimizer has accurate size statistics.

    A checkpoint retains the plan's size estimate, which every join multiplies. With the actual size, Spark
    broadcasts a small table without first shuffling the large one, and estimates stay bounded in iterative jobs.
    """
    path = new_scratch_path(rows.sparkSession, "rows")
    rows.write.options(**PARQUET_OPTIONS).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order.

    Exceptions are raised only after all actions have finished, so a retry never races an in-flight write.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as executor:
        futures = [
            executor.submit(inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
