"""CLI entry point for `python -m heftcast` and `spark-submit`."""

from heftcast.cli import main

main()
