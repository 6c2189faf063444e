"""Entry point for ``python -m oddsmill`` and ``spark-submit``."""

import sys

from oddsmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
