"""CLI tests that run commands in the shared test SparkSession."""

import argparse
import inspect

import pytest

from oddsmill import cli
from oddsmill.settings import CTF_ADDRESS_SETTING, Exchange
from tests.tables import fill, log_of, market, trade, values, write_tables


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Provide a CLI runner that returns stderr on failure and None on success."""
    monkeypatch.setattr(cli, "SESSION_SETTINGS", {})
    monkeypatch.setattr(cli.signal, "signal", lambda *_: None)

    def run_command(*args) -> str | None:
        return capsys.readouterr().err if cli.main(list(map(str, args))) else None

    return run_command


def test_command_options_match_function_signatures():
    (commands,) = (
        action
        for action in cli.build_parser()._actions
        if isinstance(action, argparse._SubParsersAction)
    )
    for parser in commands.choices.values():
        options = {action.dest for action in parser._actions} - {"help", "conf"}
        inspect.signature(parser.get_default("function")).bind(
            "the session", **dict.fromkeys(options)
        )
        assert parser.format_help()


def test_every_query_has_docstring():
    assert all(inspect.getdoc(query) for query in cli.discover_queries().values())


def test_pipeline_runs_end_to_end_from_raw_logs(spark, run, tmp_path):
    data_dir = write_tables(
        tmp_path / "data",
        raw_logs=[log_of(fill(n)) for n in (1, 2, 3)],
        markets=[market(1)],
    )
    commands = [
        ["ingest-onchain-range", "--data", data_dir, "--range", 1, 2],
        ["merge-sessions", "--data", data_dir],
        ["ingest-onchain-continue", "--data", data_dir],
        ["merge-fills-dedup", "--data", data_dir],
        ["clean-users", "--data", data_dir],
        [
            "sort-file",
            "users",
            "-i",
            f"{data_dir}/users.parquet",
            "-o",
            tmp_path / "sorted",
        ],
        [
            "follow-ticker",
            "--landing",
            f"{data_dir}/trades.parquet",
            "--out",
            data_dir,
            "--once",
        ],
        ["query", "wallet_positions", "--data", data_dir, "-o", tmp_path / "positions"],
    ]
    assert [run(*command) for command in commands] == [None] * len(commands)
    assert spark.read.parquet(f"{tmp_path}/sorted").count() == 6
    assert values(
        spark.read.parquet(f"{data_dir}/ticker.parquet"), "latest.block_number"
    ) == [3]
    assert values(spark.read.parquet(f"{tmp_path}/positions"), "net_token1") == [
        -30,
        30,
    ]


def test_user_errors_print_message_instead_of_traceback(run, tmp_path):
    assert "no table 'trades'" in run("clean-all", "--data", tmp_path)
    assert "before its start" in run(
        "ingest-onchain-range", "--data", tmp_path, "--range", 9, 3
    )
    assert "no readable Parquet" in run(
        "merge-files", tmp_path / "none", "-o", tmp_path / "out"
    )


def test_rejects_landing_path_with_glob_characters(run, tmp_path, capsys):
    with pytest.raises(SystemExit):
        run("follow-fills", "--landing", rf"{tmp_path}/fills\[1\]", "--out", tmp_path)
    assert "wildcard" in capsys.readouterr().err


def test_exchange_address_is_configurable(spark, run, settings, tmp_path):
    # Synthetic address.
    address = "0x" + "Ab" * 20
    write_tables(tmp_path, trades=[trade(1), trade(2, taker=address)])
    settings(CTF_ADDRESS_SETTING, address)
    run("clean-quant", "--data", tmp_path)
    assert values(spark.read.parquet(f"{tmp_path}/quant.parquet"), "block_number") == [
        1
    ]
    settings(CTF_ADDRESS_SETTING, "0x12")
    with pytest.raises(ValueError, match="40 hex digits"):
        Exchange.of(spark)
