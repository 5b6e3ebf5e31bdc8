"""Entry point for ``python -m ratinglake`` and ``spark-submit``."""

import sys

from ratinglake.cli import main

sys.exit(main())
