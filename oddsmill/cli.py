"""The command line: a command for each job, file tool and stream, and ``query`` for every analysis.

A command is named after its function, and its options are that function's arguments.
"""

import argparse
import inspect
import logging
import signal
import sys
import threading
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from oddsmill.analytics import models, network, prices, volume, wallets
from oddsmill.plans import (
    auditing,
    cleaning,
    ingestion,
    markets,
    merging,
    processing,
    routines,
    versions,
)
from oddsmill.schemas import CHAIN_TABLES
from oddsmill.sources import files, imports
from oddsmill.sources.snapshots import ConflictError
from oddsmill.streaming import streams

MAX_DISPLAY_ROWS = 50
# The commands whose whole result is shown.
REPORTS = (
    cleaning.clean_all,
    merging.inventory,
    versions.table_history,
    versions.unused_files,
)

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    # Recording each expression's Python call site costs more than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A stream takes checkpoints in every batch, which would otherwise pile up.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # The multi-step jobs and the streams generate more classes than the default cache of 100 holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Hashes hardly repeat, so the Parquet writer would build a dictionary for them only to discard it.
    "spark.hadoop.parquet.enable.dictionary#transaction_hash": "false",
    "spark.hadoop.parquet.enable.dictionary#order_hash": "false",
}


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every function that gives a DataFrame from just a session and a data folder, by name."""
    jobs = (
        imports,
        ingestion,
        markets,
        processing,
        cleaning,
        merging,
        auditing,
        routines,
        versions,
        streams,
    )
    queries = {}
    for module in (*jobs, prices, volume, wallets, network, models):
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            required = [
                given.name
                for given in signature.parameters.values()
                if given.default is given.empty
            ]
            if (
                required == ["spark", "data_dir"]
                and signature.return_annotation is DataFrame
            ):
                queries[name] = function
    return queries


def query(
    spark: SparkSession, name: str, data_dir: str, output_path: str | None = None
) -> None:
    """Compute any analysis, or try any job out on a scratch folder, and show or store the result."""
    result = discover_queries()[name](spark, data_dir)
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(MAX_DISPLAY_ROWS, truncate=False)


def landing_folder(path: str) -> str:
    """Refuse a folder with an escaped wildcard in its name. Spark would read each file of a batch several times."""
    if "\\" in path:
        raise argparse.ArgumentTypeError(
            "files can't be streamed from a folder with a wildcard character in its name"
        )
    return path


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands. An option that isn't given is left to the function's default."""
    root = argparse.ArgumentParser(
        prog="oddsmill", description="Jobs and analyses for prediction-market data."
    )
    commands = root.add_subparsers(required=True, metavar="COMMAND")

    def command(function: Callable) -> argparse.ArgumentParser:
        description = inspect.getdoc(function)
        parser = commands.add_parser(
            function.__name__.replace("_", "-"),
            help=description.splitlines()[0],
            description=description,
            argument_default=argparse.SUPPRESS,
        )
        parser.set_defaults(function=function)
        parser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        parameters = inspect.signature(function).parameters
        if "data_dir" in parameters:
            parser.add_argument(
                "--data",
                dest="data_dir",
                required=True,
                help="the folder of the tables",
            )
        if "out_dir" in parameters:
            is_required = "data_dir" not in parameters
            parser.add_argument(
                "--out",
                dest="out_dir",
                required=is_required,
                help="where to write; else --data",
            )
        if "use_filter" in parameters:
            parser.add_argument(
                "--use-filter",
                action="store_true",
                help="only trades of the stored up/down filter",
            )
        if "landing" in parameters:
            parser.add_argument(
                "--landing",
                required=True,
                type=landing_folder,
                help="where Parquet files land",
            )
        if "trigger" in parameters:
            parser.add_argument("--max-files", type=int, help="files per batch")
            parser.add_argument(
                "--once",
                dest="trigger",
                action="store_const",
                const=streams.AVAILABLE_NOW_TRIGGER,
                default={"processingTime": f"{ingestion.SECONDS_PER_BLOCK} seconds"},
                help="end when caught up",
            )
        return parser

    parser = command(routines.sync_all)
    parser.add_argument(
        "--no-process",
        dest="process",
        action="store_false",
        help="stop after merging the fills",
    )
    command(routines.sync_fills)
    parser = command(routines.update_all)
    parser.add_argument(
        "--clean",
        action="store_true",
        default=False,
        help="rebuild users and quant too",
    )
    parser.add_argument(
        "--skip-recovery",
        dest="recover",
        action="store_false",
        help="leave unknown tokens unknown",
    )
    command(routines.refetch_failed_ranges).add_argument(
        "range_files", nargs="*", help="files of 'start-end' lines"
    )
    parser = command(routines.rebuild_data_set)
    parser.add_argument("new_dir", help="the folder of the new data set")
    parser.add_argument("--last-block", type=int)

    command(versions.adopt_table).add_argument("table")
    command(versions.table_history).add_argument("table")
    parser = command(versions.restore_table)
    parser.add_argument("table")
    parser.add_argument("version_no", type=int)
    parser = command(versions.export_table)
    parser.add_argument("table")
    parser.add_argument(
        "--version", dest="version_no", type=int, help="else the current one"
    )
    parser.add_argument("-o", "--output", dest="output_path", required=True)
    command(versions.unused_files).add_argument(
        "--keep", type=int, required=True, help="versions of each table"
    )
    command(files.copy_folder).add_argument(
        "-o", "--output", dest="output_path", required=True
    )

    parser = command(imports.import_table)
    parser.add_argument("table", choices=imports.PUBLISHED_TABLES)
    parser.add_argument("paths", nargs="+")
    parser = command(imports.import_published_tables)
    parser.add_argument(
        "--only",
        dest="parts",
        nargs="+",
        choices=imports.DOWNLOAD_TABLES,
        help="else all four",
    )
    command(imports.import_logs).add_argument("paths", nargs="+")
    command(imports.import_responses).add_argument("paths", nargs="+")

    parser = command(ingestion.ingest_onchain_range)
    blocks = parser.add_mutually_exclusive_group()
    blocks.add_argument(
        "--range", dest="block_range", nargs=2, type=int, metavar=("FIRST", "LAST")
    )
    blocks.add_argument(
        "--blocks", dest="last_blocks", type=int, metavar="N", help="the last N blocks"
    )
    parser.add_argument(
        "--merge", action="store_true", help="append to the main tables at once"
    )
    command(ingestion.ingest_onchain_continue)
    parser = command(ingestion.rebuild_updown_fills)
    parser.add_argument("--first-block", type=int)
    parser.add_argument("--last-block", type=int)
    parser.add_argument("--restart", action="store_true", help="ignore the saved block")

    command(markets.ingest_new_markets).add_argument(
        "--from-start", action="store_true", help="ignore saved progress"
    )
    command(markets.refresh_open_markets)
    command(markets.recover_missing_markets)
    command(markets.flatten_market_feed)
    command(markets.build_updown_filter).add_argument(
        "--preview", action="store_true", help="write nothing"
    )
    command(markets.lift_updown_filter)
    parser = command(markets.filter_updown_fills)
    parser.add_argument(
        "--build-filter",
        action="store_true",
        default=False,
        help="else the stored one is needed",
    )
    parser.add_argument(
        "--dry-run", action="store_true", help="count, but write nothing"
    )

    parser = command(processing.process_historical_full)
    parser.add_argument(
        "--chunk-bytes", type=int, help="bytes of fills between two saves"
    )
    parser.add_argument("--max-chunks", type=int, help="stop after this many chunks")
    parser = command(processing.process_updown_trades)
    parser.add_argument(
        "--build-filter",
        action="store_true",
        default=False,
        help="else the stored one is used",
    )
    command(processing.process_new_fills)
    command(processing.process_historical_incremental)
    parser = command(processing.process_with_recovery)
    parser.add_argument(
        "--skip-recovery",
        dest="recover",
        action="store_false",
        help="leave unknown tokens unknown",
    )
    command(processing.backfill_trade_markets)
    command(processing.process_snapshot).add_argument(
        "shards", nargs="*", help="paths or patterns"
    )

    for job in (cleaning.clean_all, cleaning.clean_quant, cleaning.clean_users):
        command(job).add_argument(
            "--trial",
            dest="trial_rows",
            type=int,
            metavar="N",
            help="only the first N trades",
        )
    parser = command(cleaning.sort_file)
    parser.add_argument(
        "--trial",
        dest="trial_rows",
        type=int,
        metavar="N",
        help="only the first N rows",
    )
    parser.add_argument("table", choices=["users", "quant"])
    parser.add_argument("-i", "--input", dest="input_path", required=True)
    parser.add_argument("-o", "--output", dest="output_path", required=True)
    command(cleaning.latest_trades_preview)

    command(merging.merge_sessions)
    command(merging.merge_fills_dedup).add_argument(
        "patterns", nargs="*", help="paths or patterns, by precedence"
    )
    command(merging.remove_copies).add_argument("table", choices=CHAIN_TABLES)
    command(merging.compact_table).add_argument(
        "table", choices=[*CHAIN_TABLES, "streamed_fills", "streamed_trades"]
    )
    parser = command(merging.merge_snapshot_shards)
    parser.add_argument("shards", nargs="*", help="paths or patterns")
    parser.add_argument(
        "--dry-run", action="store_true", help="count, but write nothing"
    )
    parser = command(merging.merge_files)
    parser.add_argument("patterns", nargs="+", help="paths or patterns, by precedence")
    parser.add_argument("-o", "--output", dest="output_path", required=True)
    parser.add_argument(
        "--dedup", action="store_true", help="keep only the first copy of each fill"
    )
    parser = command(merging.merge_aligned)
    parser.add_argument("drifted_path")
    parser.add_argument("main_path")
    parser.add_argument("-o", "--output", dest="output_path", required=True)
    command(merging.inventory).add_argument(
        "patterns", nargs="+", help="paths or patterns, by precedence"
    )

    command(auditing.quarantine_bad_fills)
    command(auditing.uncovered_ranges)

    parser = command(streams.follow_chain)
    parser.add_argument(
        "--first-block", type=int, help="skip the logs of earlier blocks"
    )
    parser.add_argument(
        "--markers",
        action="store_true",
        help="take only the requests that are marked complete",
    )
    parser.add_argument(
        "--archive",
        action="store_true",
        help="move consumed requests out of the landing folder",
    )
    command(streams.mark_complete).add_argument(
        "request", help="a file or folder in the landing folder"
    )
    command(streams.follow_fills)
    command(streams.follow_trades)
    command(streams.follow_bars)
    command(streams.follow_positions)
    command(streams.follow_ticker)
    command(streams.follow_ledger)
    command(streams.follow_markets)

    parser = command(query)
    parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    parser.add_argument(
        "-o",
        "--output",
        dest="output_path",
        help="a new folder for the result; else it is shown",
    )
    return root


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status. Jobs report through the log."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("oddsmill").setLevel(logging.INFO)

    function = options.pop("function")
    if "out_dir" in inspect.signature(function).parameters and "out_dir" not in options:
        options["out_dir"] = options["data_dir"]
    settings = SESSION_SETTINGS | dict(
        setting.partition("=")[::2] for setting in options.pop("conf")
    )
    spark = (
        SparkSession.builder.appName(f"oddsmill {function.__name__}")
        .config(map=settings)
        .getOrCreate()
    )
    try:
        result = function(spark, **options)
    except (AnalysisException, ConflictError, FileNotFoundError, ValueError) as error:
        print(f"oddsmill: {error}", file=sys.stderr)
        return 1

    if isinstance(result, StreamingQuery):
        # A handler can't call into the JVM itself, since it interrupts a call that is still waiting for its answer.
        stop = threading.Event()
        for number in (signal.SIGINT, signal.SIGTERM):
            signal.signal(number, lambda *_: stop.set())
        streams.monitor_query(result, stop)
    elif function in REPORTS:
        result.show(result.count(), truncate=False)
    return 0
