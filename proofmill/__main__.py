"""CLI entry point for `python -m proofmill` and `spark-submit`."""

import sys

from proofmill.cli import main

sys.exit(main())
