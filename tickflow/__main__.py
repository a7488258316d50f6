"""Entry point for ``python -m tickflow`` and ``spark-submit``."""

import sys

from tickflow.cli import main

if __name__ == "__main__":
    sys.exit(main())
