"""Entry point for ``python -m salesflow`` and ``spark-submit``."""

import sys

from salesflow.cli.main import main

if __name__ == "__main__":
    sys.exit(main())
