"""Entry point for `python -m barrelcast` and spark-submit."""

import sys

from barrelcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
