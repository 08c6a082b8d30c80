"""CLI entry point. Run with `python -m sendworth`, or pass this file to `spark-submit`."""

import sys

from sendworth.cli import main

if __name__ == "__main__":
    sys.exit(main())
