"""CLI entry point for the corpus operators: ``python -m skywx.llm``."""

from skywx.llm.cli import main

if __name__ == "__main__":
    main()
