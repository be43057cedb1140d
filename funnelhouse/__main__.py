"""CLI entry point for ``python -m funnelhouse`` and ``spark-submit``."""

import sys

from funnelhouse.cli import main

sys.exit(main())
