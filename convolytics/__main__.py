"""Entry point for ``python -m convolytics`` and ``spark-submit``."""

import sys

from convolytics.cli import main

if __name__ == "__main__":
    sys.exit(main())
