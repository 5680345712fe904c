"""Entry point for `python -m playtrail` and for `spark-submit`."""

import sys

from playtrail.cli import main

if __name__ == "__main__":
    sys.exit(main())
