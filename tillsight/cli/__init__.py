"""Command-line interface, invoked as `tillsight COMMAND ...` or through `spark-submit`."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Sequence
from datetime import date, datetime

from tillsight import config
from tillsight.cli import commands
from tillsight.jobs.load import REPLAY_TIME_FORMATS
from tillsight.queries import catalogue
from tillsight.session import start_session
from tillsight.sources.exports import ENCODING
from tillsight.sources.replay import FILES_PER_BATCH

# Subcommand name -> (handler, space-separated argument names).
_COMMANDS = {
    "load": (commands.load_exports, "exports output"),
    "audit": (commands.audit_exports, "exports output"),
    "replay": (commands.replay_rejects, "exports output --time-formats --encoding"),
    "kpis": (commands.run_kpis, "exports output --country --as-of"),
    "segments": (commands.run_segmentation, "exports output --country"),
    "ltv": (commands.run_ltv, "exports output --country --as-of --study --trees"),
    "next-purchase": (
        commands.run_next_purchase,
        "exports output --country --as-of --study --trees",
    ),
    "all": (commands.run_all, "exports output --country --as-of --trees"),
    "report": (
        commands.report,
        "analysis lines output --country --as-of --study --trees",
    ),
    "train": (commands.train, "task lines model --country --as-of --study --trees"),
    "score": (
        commands.score,
        "task lines model output --country --as-of --period --trees",
    ),
    "retrain": (commands.retrain, "lines model --country --as-of --study --trees"),
    "backtest": (
        commands.backtest,
        "lines output --country --as-of --study --test-study --trees",
    ),
    "forecast": (commands.forecast, "lines output cutoff --country"),
    "snapshots": (commands.write_snapshots, "lines output dates --country"),
    "history": (commands.merge_history, "lines output dates --country --centres"),
    "merge": (commands.merge_feed, "target lines output batches --country"),
    "stream": (
        commands.run_stream,
        "stream inbox output --lines --model --country --as-of --feed-as-of --centres "
        "--trees --files-per-batch --every",
    ),
    "query": (
        commands.run_query,
        "query data --output --country --as-of --feed-as-of --centres --trees",
    ),
    "show": (commands.show, "output table"),
    "tidy": (commands.tidy, "output"),
}

_LINES_HELP = "invoice lines: a Parquet table, a CSV file, or the output folder of a load or merge"
_ARGUMENTS = {
    "exports": {"help": "a CSV export, or a folder of them"},
    "lines": {"help": _LINES_HELP},
    "--lines": {"help": _LINES_HELP},
    "--encoding": {"default": ENCODING, "help": "of CSV files (default: %(default)s)"},
    "--time-format": {"help": "of the times in a CSV file, like 'M/d/yyyy H:mm:ss'"},
    "--time-formats": {
        "nargs": "+",
        "default": REPLAY_TIME_FORMATS,
        "help": "further formats to try, in order (default: %(default)s)",
    },
    "model": {"help": "folder of the saved model"},
    "--model": {"help": "folder of the saved next-purchase model"},
    "output": {"help": "output folder"},
    "--output": {
        "help": "keep the result and any models in this folder instead of printing it"
    },
    "--country": {
        "default": config.HOME_MARKET,
        "help": "the market (default: %(default)s)",
    },
    "--as-of": {
        "type": date.fromisoformat,
        "default": config.CALENDAR.as_of,
        "help": "periods end where this date's month begins (default: %(default)s)",
    },
    "--feed-as-of": {
        "type": date.fromisoformat,
        "default": config.FEED_CALENDAR.as_of,
        "help": "the same for periods that cover the till feed (default: %(default)s)",
    },
    "--study": {
        "type": datetime.fromisoformat,
        "nargs": 3,
        "metavar": ("START", "CUTOFF", "END"),
        "help": "bounds of the observed and the target period (default: by --as-of)",
    },
    "--test-study": {
        "type": datetime.fromisoformat,
        "nargs": 3,
        "metavar": ("START", "CUTOFF", "END"),
        "help": "the same for the later period to test on (default: by --as-of)",
    },
    "cutoff": {"type": datetime.fromisoformat, "help": "the date to forecast from"},
    "--period": {
        "type": datetime.fromisoformat,
        "nargs": 2,
        "metavar": ("START", "END"),
        "help": "the behaviour to score (default: by --as-of)",
    },
    "--trees": {
        "type": int,
        "help": f"trees per class (default: {config.BoostingParams.trees})",
    },
    "dates": {
        "type": date.fromisoformat,
        "nargs": "+",
        "help": "dates like 2011-12-01",
    },
    "--centres": {
        "help": "output folder with saved centres (default: the quarterly centres)"
    },
    "analysis": {"choices": ("kpis", "segments", "ltv", "next-purchase")},
    "task": {"choices": ("ltv", "next-purchase")},
    "target": {"choices": ("ledger", "customers", "monthly-kpis")},
    "batches": {
        "nargs": "+",
        "help": "Parquet tables of feed rows, merged in this order",
    },
    "stream": {"choices": commands.STREAMS},
    "inbox": {
        "help": "folder in which Parquet files of feed rows or deliveries arrive"
    },
    "--files-per-batch": {"type": int, "default": FILES_PER_BATCH},
    "--every": {
        "help": "keep running at this interval, like '1 minute' (default: catch up, stop)"
    },
    "query": {
        "choices": catalogue(),
        "metavar": "query",
        "help": "see the command `queries`",
    },
    "data": {"help": "folder with the input tables"},
    "table": {"nargs": "?", "help": "a table's name (default: list all)"},
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "queries":
        for name, query in catalogue().items():
            print(f"{name}\n    {query.__doc__}")
        return
    if args.command == "stream":
        _, inputs = commands.STREAMS[args.stream]
        missing = [
            n for n in ("lines", "model") if n in inputs and not getattr(args, n)
        ]
        if missing:
            parser.error(f"the stream {args.stream} needs --{' and --'.join(missing)}")

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillsight").setLevel(logging.INFO)
    handler, _ = _COMMANDS[args.command]
    handler(start_session(dict(args.conf)), args)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tillsight", description="Customer analytics on invoice lines."
    )
    parser.set_defaults(study=None, trees=None)
    subparsers = parser.add_subparsers(required=True, dest="command", metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        if "lines" in arg_names:
            arg_names += " --encoding --time-format"
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
        subparser.add_argument(
            "--conf",
            type=_setting,
            action="append",
            default=[],
            help="a Spark setting, KEY=VALUE",
        )
    subparsers.add_parser("queries", help="List the ready-made queries.")
    return parser


def _setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value
