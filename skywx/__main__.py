"""CLI entry point for ``python -m skywx`` and ``spark-submit``."""

from skywx.cli import main

if __name__ == "__main__":
    main()
