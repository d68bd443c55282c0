"""CLI entry point for `python -m waitscope` and spark-submit."""

import sys

from waitscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
