"""Tests for table storage: atomic writes, idempotent replays and upserts."""

from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter

from poolstay.session import checkpoint, materialise_as_parquet, get_checkpoint_dir
from poolstay.sources.pruning import BLOCKS_PER_BUCKET, bucket_by_block, bucket_by_key
from poolstay.sources.sinks import write_jdbc, write_text
from poolstay.sources.tables import KeyedTable, Table
from poolstay.sources.warehouse import MARTS, STAGING, Warehouse
from tests.support import SimulatedJobFailure, frame, stopping_at, to_sorted_tuples

SCHEMA = "id int, name string"


@pytest.fixture
def rows(spark):
    return lambda *values: frame(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "things"), SCHEMA)


@pytest.fixture
def keyed(spark, tmp_path):
    return KeyedTable(
        spark, str(tmp_path / "things"), SCHEMA, key=["id"], max_increments=3
    )


def test_missing_table_reads_as_empty_and_empty_append_creates_it(table, rows):
    assert not table.exists()
    assert (table.read().dtypes, to_sorted_tuples(table.read())) == (
        [("id", "int"), ("name", "string")],
        [],
    )
    table.append(rows())
    assert table.exists()


def test_replace_keeps_earlier_snapshots_readable(table, rows):
    table.append(rows((1, "a")))
    table.append(rows((1, "a"), (2, "b")))
    snapshot_df = table.read()
    table.replace(snapshot_df.distinct())
    assert to_sorted_tuples(table.read()) == [(1, "a"), (2, "b")]
    assert snapshot_df.count() == 3
    assert len(table.superseded()) == 2


@pytest.mark.parametrize("write", ["upsert", "replace"])
def test_failed_write_leaves_table_unchanged(keyed, rows, write):
    keyed.replace(rows((1, "a")))
    with stopping_at("things"), pytest.raises(SimulatedJobFailure):
        getattr(keyed, write)(rows((1, "b")), "batch-1")
    assert to_sorted_tuples(keyed.read()) == [(1, "a")]
    getattr(keyed, write)(rows((1, "b")), "batch-1")
    assert to_sorted_tuples(keyed.read()) == [(1, "b")]


def test_append_with_same_tag_is_idempotent(table, rows):
    table.append(rows((1, "a")), "batch-1")
    assert (
        to_sorted_tuples(table.append(rows((2, "b")), "batch-1"))
        == to_sorted_tuples(table.read())
        == [(1, "a")]
    )
    with pytest.raises(ValueError):
        table.append(rows(), "../elsewhere")


def test_insert_missing_never_matches_null_keys(table, rows):
    table.append(rows((1, "a"), (None, "n")))
    assert to_sorted_tuples(
        table.insert_missing(rows((1, "b"), (2, "b"), (None, "n")), ["id"])
    ) == [(2, "b"), (None, "n")]


def get_scan_metrics(df):
    """Return the number of files and rows read by a DataFrame's single scan. Collect the DataFrame first."""
    metrics = df._jdf.queryExecution().executedPlan().collectLeaves().head().metrics()
    return [metrics.apply(name).value() for name in ("numFiles", "numOutputRows")]


def test_small_batch_with_late_row_prunes_unrelated_buckets(spark, tmp_path):
    blocks = spark.range(0, 12 * BLOCKS_PER_BUCKET, 64).selectExpr(
        "string(id % 3) AS chain_name", "id AS block_height"
    )
    history = Table(
        spark,
        str(tmp_path),
        "chain_name string, block_height bigint",
        bucket_by_block(),
    )
    history.append(blocks)
    batch = [
        ("0", 192),
        ("2", 12 * BLOCKS_PER_BUCKET - 256),
        ("2", 12 * BLOCKS_PER_BUCKET - 64),
    ]
    pruned_df = history.read(
        bucket_by_block().reach(frame(spark, batch, history.schema))
    )
    assert sorted(pruned_df.collect()) == batch
    # The table has 1.5 million rows in 36 files; the scan reads one 20,000-row Parquet page from each of two files.
    n_files, n_rows = get_scan_metrics(pruned_df)
    assert (n_files, len(history.read().inputFiles())) == (
        2,
        36,
    ) and n_rows <= 2 * 20_000


def test_key_lookup_reads_only_matching_buckets(spark, tmp_path, rows):
    keyed_table = KeyedTable(
        spark, str(tmp_path), SCHEMA, bucket_by_key("id"), key=["id"]
    )
    keyed_table.replace(rows(*((row_id, "old") for row_id in range(200))))
    keyed_table.upsert(rows((7, "new")), delete=rows((8, None)))
    matched_df = keyed_table.matching(rows((7, ""), (8, "")).select("id"))
    assert to_sorted_tuples(matched_df) == [(7, "new")]
    assert (
        len({Path(file).parent.name for file in matched_df.inputFiles()})
        <= 2
        < len(keyed_table.read().inputFiles())
    )


def test_pruning_includes_rows_written_before_bucketing(table, rows):
    table.append(rows((1, "a")))
    bucketed = replace(table, bucketing=bucket_by_key("id"))
    batch = rows((1, "b"), (2, "b"))
    assert to_sorted_tuples(
        bucketed.insert_missing(batch, ["id"], bucketed.bucketing.reach(batch))
    ) == [(2, "b")]


def test_last_upsert_wins_across_deletes_and_compaction(keyed, rows):
    keyed.replace(rows((1, "a"), (2, "a"), (None, "a")))
    keyed.upsert(rows((2, "b"), (3, "b"), (None, "b")))
    keyed.upsert(rows((3, "c")), delete=rows((1, None), (2, None)))
    assert to_sorted_tuples(keyed.read()) == [(3, "c"), (None, "b")]
    assert to_sorted_tuples(keyed.matching(rows((None, ""), (1, "")).select("id"))) == [
        (None, "b")
    ]
    keyed.upsert(rows((1, "d")), "batch-9")
    assert len(keyed.superseded()) == 4
    keyed.upsert(rows((1, "replayed")), "batch-9")
    assert to_sorted_tuples(keyed.read()) == [(1, "d"), (3, "c"), (None, "b")]


def test_raw_tables_store_columns_as_strings(spark, tmp_path):
    table = Table(spark, str(tmp_path / "raw"))
    with pytest.raises(FileNotFoundError):
        table.read()
    df = frame(spark, [(1, 0.5), (None, float("nan"))], "Block bigint, Value double")
    write_text(table, df)
    write_text(table, df)
    assert table.read().count() == 4
    write_text(table, df, replace=True)
    assert (table.read().columns, to_sorted_tuples(table.read())) == (
        ["block", "value"],
        [("1", "0.5"), (None, None)],
    )


def test_jdbc_sink_appends_by_default_and_overwrites_on_replace(rows):
    # The JDBC URL is a placeholder, and the writer is mocked so that no connection is opened.
    with patch.object(DataFrameWriter, "jdbc") as mock_jdbc:
        write_jdbc(rows(), "jdbc:example", "marts.things")
        write_jdbc(
            rows(),
            "jdbc:example",
            "marts.things",
            replace=True,
            options={"batchsize": "5"},
        )
    calls = [
        (call.kwargs["mode"], call.kwargs["properties"]["batchsize"])
        for call in mock_jdbc.call_args_list
    ]
    assert calls == [("append", "1000"), ("overwrite", "5")]


def test_custom_layer_name_is_trimmed_and_used_as_is(spark, tmp_path, rows):
    warehouse = Warehouse(spark, str(tmp_path), {MARTS: "  Trial "})
    assert warehouse.lp_positions.path == f"{tmp_path}/Trial/lp_positions"
    assert warehouse.layer_name(STAGING) == "staging"
    warehouse.publish(MARTS, "things", rows((1, "a")))
    assert to_sorted_tuples(spark.sql("SELECT * FROM Trial_things")) == [(1, "a")]


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark)
    assert checkpoint_dir == spark.conf.get("spark.checkpoint.dir", checkpoint_dir)
    assert checkpoint(spark.range(3)).count() == 3
    for path in (
        spark.sparkContext.getCheckpointDir(),
        *materialise_as_parquet(spark.range(3)).inputFiles(),
    ):
        assert Path(urlparse(path).path).is_relative_to(urlparse(checkpoint_dir).path)


def test_cluster_requires_explicit_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
