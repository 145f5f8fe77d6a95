"""CLI entry point for ``python -m hearthbook`` and ``spark-submit``."""

import sys

from hearthbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
