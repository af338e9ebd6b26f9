"""Run as `python -m fleetsieve`, or pass this file to `spark-submit`."""

import sys

from fleetsieve.cli import main

if __name__ == "__main__":
    sys.exit(main())
