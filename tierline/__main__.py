"""CLI entry point for `python -m tierline` and spark-submit."""

import sys

from tierline.cli import main

if __name__ == "__main__":
    sys.exit(main())
