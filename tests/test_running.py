"""Tests for the CLI, the checkpoint directory and the Spark session helpers."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from drawledger.cli import build_parser, main
from drawledger.commands import JOBS, REPORTS
from drawledger.session import run_concurrently, session_settings
from drawledger.sources.tables import open_table
from drawledger.workspace import (
    CHECKPOINT_DIR_SETTING,
    make_scratch_path,
    get_checkpoint_dir,
)


def test_every_command_prints_help(capsys):
    parser = build_parser()
    for command in [
        "",
        *(function.__name__.replace("_", "-") for function in (*JOBS, *REPORTS)),
    ]:
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args(f"{command} --help".split())
        assert command in capsys.readouterr().out


def test_cli_runs_job(spark, warehouse, target, capsys):
    source_args = (
        f"--source {warehouse}/yn_tickets.parquet --plays {warehouse}/dim_play.parquet"
    )
    filter_args = "--games 10001,10002 --load-days 2019-12-02"
    main(
        f"load-yunnan-tickets {source_args} --target {target} {filter_args}".split(),
        spark,
    )
    loaded_rows = open_table(spark, target).collect()
    assert {(row.etl_date, row.game_code[:4]) for row in loaded_rows} == {
        ("2019-12-02", "1000")
    }
    assert f"{len(loaded_rows)} rows written to {target}" in capsys.readouterr().out


def test_cli_shows_or_saves_report(spark, warehouse, target, capsys):
    main(["--show", "3", "top-stations", "--warehouse", warehouse], spark)
    assert "only showing top 3 rows" in capsys.readouterr().out
    main(["top-stations", "--warehouse", warehouse, "--save-to", target], spark)
    assert open_table(spark, target).count() > 3


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert make_scratch_path(spark, "x").startswith(
        spark.conf.get(CHECKPOINT_DIR_SETTING)
    )


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=CHECKPOINT_DIR_SETTING):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_overlapping_contexts_restore_setting_on_last_exit(spark):
    config_key = "spark.sql.legacy.javaCharsets"
    first, second = (session_settings(spark, {config_key: "true"}) for _ in range(2))
    first.__enter__()
    second.__enter__()
    first.__exit__(None, None, None)
    assert spark.conf.get(config_key) == "true"
    second.__exit__(None, None, None)
    assert spark.conf.get(config_key) == "false"


def test_concurrent_actions_return_in_order_and_propagate_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(5).count) == [3, 5]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
