"""CLI entry point, run with `python -m tallyloom` or as the spark-submit application file."""

import sys

from tallyloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
