"""Entry point for ``python -m doorplate`` and for spark-submit."""

import sys

from doorplate.cli import main

sys.exit(main())
