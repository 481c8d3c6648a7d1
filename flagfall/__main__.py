"""Entry point for ``python -m flagfall`` and ``spark-submit``."""

import sys

from flagfall.cli import main

sys.exit(main())
