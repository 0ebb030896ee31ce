"""CLI entry point for ``python -m beatbook``."""

from beatbook.cli import main

main()
