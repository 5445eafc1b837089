"""Entry point for ``python -m depotcast`` and spark-submit."""

import sys

from depotcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
