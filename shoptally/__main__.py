"""Entry point for `python -m shoptally` and for spark-submit."""

import sys

from shoptally.cli import main

if __name__ == "__main__":
    sys.exit(main())
