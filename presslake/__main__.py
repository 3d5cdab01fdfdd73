"""CLI entry point for `python -m presslake` and `spark-submit`."""

from presslake.cli import main

main()
