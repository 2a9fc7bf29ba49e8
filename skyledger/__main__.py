"""CLI entry point for `python -m skyledger` or `spark-submit`."""

import sys

from skyledger.cli import main

sys.exit(main())
