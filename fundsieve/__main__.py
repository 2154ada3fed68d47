"""Entry point for ``python -m fundsieve`` and ``spark-submit``."""

import sys

from fundsieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
