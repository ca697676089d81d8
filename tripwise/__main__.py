"""Entry point for ``python -m tripwise`` and ``spark-submit``."""

import sys

from tripwise.cli import main

if __name__ == "__main__":
    sys.exit(main())
