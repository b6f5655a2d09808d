"""CLI entry point. Run ``python -m tripdock`` or pass this file to ``spark-submit``."""

import sys

from tripdock.cli import main

if __name__ == "__main__":
    sys.exit(main())
