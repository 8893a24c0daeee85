"""Entry point for `python -m tallygate` and `spark-submit`."""

import sys

from tallygate.cli import main

if __name__ == "__main__":
    sys.exit(main())
