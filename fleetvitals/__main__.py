"""CLI entry point. Run ``python -m fleetvitals --help``, or pass this file to spark-submit."""

from fleetvitals.cli import main

main()
