"""The ``rowtide`` CLI. Exits with 0 on success, 1 on error and 2 on invalid arguments."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from rowtide.cli.arguments import build_parser

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("rowtide").setLevel(args.log_level)
    try:
        args.handler(args)
    except Exception as error:
        log.error(
            "%s failed: %s",
            args.command,
            error,
            exc_info=log.isEnabledFor(logging.DEBUG),
        )
        return 1
    return 0
