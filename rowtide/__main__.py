"""CLI entry point for ``python -m rowtide`` and ``spark-submit``."""

import sys

from rowtide.cli import main

if __name__ == "__main__":
    sys.exit(main())
