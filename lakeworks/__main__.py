"""CLI entry point for ``python -m lakeworks`` and ``spark-submit``."""

import sys

from lakeworks.cli import main

if __name__ == "__main__":
    sys.exit(main())
