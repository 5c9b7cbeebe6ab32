"""CLI entry point for `python -m wagenpark` and `spark-submit`."""

import sys

from wagenpark.cli import main

sys.exit(main())
