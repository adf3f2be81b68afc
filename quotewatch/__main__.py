"""CLI entry point for ``python -m quotewatch`` and ``spark-submit``."""

import sys

from quotewatch.cli import main

if __name__ == "__main__":
    sys.exit(main())
