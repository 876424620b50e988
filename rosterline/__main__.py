"""CLI entry point for ``python -m rosterline`` and spark-submit."""

import sys

from rosterline.cli import main

if __name__ == "__main__":
    sys.exit(main())
