"""Entry point for ``python -m tieout`` and ``spark-submit``."""

import sys

from tieout.cli import main

sys.exit(main())
