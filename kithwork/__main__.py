"""CLI entry point for ``python -m kithwork`` and ``spark-submit``."""

import sys

from kithwork.cli import main

sys.exit(main())
