"""CLI entry point for `python -m countercheck` and `spark-submit`."""

import sys

from countercheck.cli import main

sys.exit(main())
