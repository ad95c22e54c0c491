"""Entry point for `python -m milepost` and for spark-submit."""

import sys

from milepost.cli import main

if __name__ == "__main__":
    sys.exit(main())
