"""Entry point for ``python -m stationflow``."""

import sys

from stationflow.cli import main

sys.exit(main())
