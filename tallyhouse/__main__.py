"""Entry point for ``python -m tallyhouse``."""

import sys

from tallyhouse.cli import main

sys.exit(main())
