"""CLI entry point for ``python -m kentro`` and ``spark-submit``."""

import sys

from kentro.cli import main

sys.exit(main())
