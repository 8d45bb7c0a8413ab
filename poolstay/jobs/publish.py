"""Publish the models as plain Parquet, so dashboards and SQL tools can read them without this library."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from poolstay.functions import sql_literal, sql_literal_list
from poolstay.operators.joins import union_by_name
from poolstay.session import resolve_hadoop_path, run_concurrently
from poolstay.sources.sinks import write_jdbc
from poolstay.sources.warehouse import MARTS, STAGING

_MARTS = ("lp_positions", "campaign_retention")


def publish_warehouse(
    spark: SparkSession,
    models: Mapping[str, DataFrame],
    destination: str,
    jdbc_url: str | None = None,
) -> DataFrame:
    """Write each model to ``<destination>/<layer>/<model>`` and return a column catalogue of the published data.

    All models are written to a temporary directory and then renamed into place, so readers never see
    partial output or a mix of old and new rows. This requires a file system with atomic directory
    renames, such as HDFS or local disk. Previous versions are archived under ``_superseded``.
    If ``jdbc_url`` is set, both marts also overwrite the database tables of the same name.
    """
    run_id = uuid.uuid4().hex
    model_paths = {
        name: f"{MARTS if name in _MARTS else STAGING}/{name}" for name in models
    }
    temp_dir = f"{destination}/_incoming/{run_id}"
    run_concurrently(
        spark,
        *(
            partial(df.write.parquet, f"{temp_dir}/{model_paths[name]}")
            for name, df in models.items()
        ),
    )
    for path in model_paths.values():
        _move_if_exists(
            spark, f"{destination}/{path}", f"{destination}/_superseded/{run_id}/{path}"
        )
        _move_if_exists(spark, f"{temp_dir}/{path}", f"{destination}/{path}")
    published_dfs = {
        name: spark.read.parquet(f"{destination}/{path}")
        for name, path in model_paths.items()
    }
    if jdbc_url:
        for name in _MARTS:
            write_jdbc(published_dfs[name], jdbc_url, name, replace=True)
    return union_by_name(
        _build_catalogue(df, *model_paths[name].split("/"))
        for name, df in published_dfs.items()
    )


def _move_if_exists(spark: SparkSession, source: str, target: str) -> None:
    (fs, source_path), (_, target_path) = resolve_hadoop_path(
        spark, source
    ), resolve_hadoop_path(spark, target)
    if fs.exists(source_path) and not (
        fs.mkdirs(target_path.getParent()) and fs.rename(source_path, target_path)
    ):
        raise OSError(f"could not move {source} to {target}")


def _build_catalogue(df: DataFrame, layer: str, model: str) -> DataFrame:
    counts_df = df.selectExpr(
        "count(*) AS n_rows", *(f"count({name}) AS {name}" for name in df.columns)
    )
    stack_args = ", ".join(
        f"{sql_literal_list(name, dtype)}, n_rows, n_rows - {name}"
        for name, dtype in df.dtypes
    )
    return counts_df.selectExpr(
        f"{sql_literal(layer)} AS layer",
        f"{sql_literal(model)} AS model",
        f"stack({len(df.columns)}, {stack_args}) AS (column_name, data_type, n_rows, n_nulls)",
    )
