"""Entry point for ``python -m gapatlas``."""

import sys

from gapatlas.cli import main

if __name__ == "__main__":
    sys.exit(main())
