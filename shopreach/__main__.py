"""Entry point for ``python -m shopreach`` and ``spark-submit``."""

import sys

from shopreach.cli import main

if __name__ == "__main__":
    sys.exit(main())
