"""Entry point for `python -m mealmart` and for spark-submit."""

import sys

from mealmart.cli import main

if __name__ == "__main__":
    sys.exit(main())
