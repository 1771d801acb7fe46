"""Entry point for ``python -m routebook`` and for ``spark-submit``."""

import sys

from routebook.cli import main

if __name__ == "__main__":
    sys.exit(main())
