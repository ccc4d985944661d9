"""CLI entry point. Run ``python -m logwright``, or pass this file to ``spark-submit``."""

import sys

from logwright.cli import main

if __name__ == "__main__":
    sys.exit(main())
