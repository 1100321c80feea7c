"""Entry point for ``python -m tallyboard`` and ``spark-submit``."""

import sys

from tallyboard.cli import main

if __name__ == "__main__":
    sys.exit(main())
