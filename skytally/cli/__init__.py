"""Command-line interface with one subcommand per job. Locations and credentials always come from the caller."""

import argparse
import logging
from collections.abc import Sequence

import skytally
from skytally.catalog import get_named_queries
from skytally.cli import batch, streams
from skytally.cli.options import OPTIONS, Settings
from skytally.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in get_named_queries().items():
            print(f"{name:38}{query.__doc__}")
    else:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
        logging.getLogger(skytally.__name__).setLevel(logging.INFO)
        args.run(Settings(build_session(f"skytally {args.command}", args.web_ui), args))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skytally", description=skytally.__doc__)
    parser.add_argument(
        "--web-ui",
        action="store_true",
        help="serve Spark's web page while the job runs",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, options) in (batch.COMMANDS | streams.COMMANDS).items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **OPTIONS[option])
    subparsers.add_parser("list", help="List the named queries.")
    return parser
