"""CLI entry point for ``python -m pitwall`` and ``spark-submit``."""

import sys

from pitwall.cli import main

sys.exit(main())
