"""Entry point for ``python -m crosswalk`` and ``spark-submit``."""

import sys

from crosswalk.cli import main

sys.exit(main())
