"""Entry point for ``python -m tillcast`` and ``spark-submit``."""

import sys

from tillcast.cli import main

sys.exit(main())
