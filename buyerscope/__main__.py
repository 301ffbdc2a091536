"""CLI entry point for ``python -m buyerscope`` and ``spark-submit``."""

import sys

from buyerscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
