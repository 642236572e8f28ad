"""Entry point for `python -m stallbook` and spark-submit."""

import sys

from stallbook.cli import main

if __name__ == "__main__":
    sys.exit(main())
