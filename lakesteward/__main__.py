"""CLI entry point for ``python -m lakesteward``."""

from lakesteward.cli import main

main()
