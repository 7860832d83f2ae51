"""Entry point for ``python -m treeframe`` and for ``spark-submit``."""

import sys

from treeframe.cli import main

if __name__ == "__main__":
    sys.exit(main())
