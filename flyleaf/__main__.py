"""Entry point for ``python -m flyleaf`` and ``spark-submit``."""

import sys

from flyleaf.cli import main

if __name__ == "__main__":
    sys.exit(main())
