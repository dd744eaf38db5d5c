"""Entry point for ``python -m tillwind`` and spark-submit."""

import sys

from tillwind.cli import main

if __name__ == "__main__":
    sys.exit(main())
