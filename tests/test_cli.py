"""Tests for the command-line interface."""

import pytest

from poolstay.cli import main
from poolstay.plans.catalog import all_queries
from tests.support import (
    address,
    assert_same_rows,
    run_reference_sql,
    make_raw_log,
    write_exports,
)


def test_pipeline_runs_end_to_end_from_exports_to_report(spark, tmp_path, capsys):
    export_dir = write_exports(
        tmp_path / "exports",
        raw_logs=[make_raw_log("Mint", 9, 0, [7, -60, 60], [7, 100, 2, 3])],
        raw_blocks=[("9", "1000", "north")],
        tracked_pools=[("north", address(1))],
        chain_heads=[("north", 11)],
    )
    export_args = ["--exports", export_dir]
    warehouse_args = [
        "--warehouse",
        str(tmp_path / "warehouse"),
        "--layer",
        "marts=trial",
    ]
    assert (
        main(["ingest", *export_args, *warehouse_args, "--pool", "north", address(1)])
        == 0
    )
    assert main(["campaigns", *export_args, *warehouse_args]) == 0
    for command in ("decode", "build", "check"):
        assert main([command, *warehouse_args]) == 0
    capsys.readouterr()
    assert main(["report", *warehouse_args, "--address", address(1)]) == 0
    assert "|post_campaign|1 " in capsys.readouterr().out
    assert main(["sql", "SELECT owner FROM trial_lp_positions", *warehouse_args]) == 0
    assert address(7) in capsys.readouterr().out


def test_failed_checks_return_nonzero_exit_code(spark, awkward, tmp_path):
    assert main(["take-over", "--exports", awkward, "--warehouse", str(tmp_path)]) == 0
    assert [
        main([command, "--warehouse", str(tmp_path), "--show", "0"])
        for command in ("build", "check")
    ] == [0, 1]


def test_query_writes_result_to_parquet(spark, awkward, tmp_path):
    output_path = str(tmp_path / "horizons")
    assert (
        main(["query", "pool_horizons", "--exports", awkward, "--output", output_path])
        == 0
    )
    assert_same_rows(
        spark.read.parquet(output_path), run_reference_sql("pool_horizons", awkward)
    )


def test_list_prints_every_query_with_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(all_queries())
    assert all(line.endswith(".") for line in lines)


def test_unknown_layer_is_rejected():
    with pytest.raises(SystemExit):
        main(["build", "--warehouse", "anywhere", "--layer", "mart=trial"])
