"""CLI entry point for ``python -m feedmill`` and ``spark-submit``."""

import sys

from feedmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
