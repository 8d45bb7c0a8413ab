"""Entry point for ``python -m poolstay`` and ``spark-submit``."""

import sys

from poolstay.cli import main

sys.exit(main())
