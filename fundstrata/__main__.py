"""CLI entry point for ``python -m fundstrata``."""

from fundstrata.cli import main

main()
