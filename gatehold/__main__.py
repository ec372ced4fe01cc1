"""Entry point for ``python -m gatehold``. This file can also be passed to ``spark-submit``."""

from gatehold.cli import main

if __name__ == "__main__":
    main()
