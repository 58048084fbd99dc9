"""Entry point for `python -m fumetrace` and spark-submit."""

import sys

from fumetrace.cli import main

sys.exit(main())
