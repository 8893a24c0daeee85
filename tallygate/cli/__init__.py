"""Command-line interface."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tallygate.cli.arguments import build_parser
from tallygate.rules import ERROR, EXIT_CODES
from tallygate.session import build_session

logger = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code. Unhandled exceptions map to ERROR, never FAIL."""
    args = build_parser().parse_args(argv)
    try:
        return (
            args.action(SparkSession.getActiveSession() or build_session(), args) or 0
        )
    except Exception:
        logger.exception("the command did not finish")
        return EXIT_CODES[ERROR]
