"""Entry point for ``python -m keelstar`` and ``spark-submit``."""

import sys

from keelstar.cli import main

if __name__ == "__main__":
    sys.exit(main())
