"""Entry point for ``python -m paperloom`` and spark-submit."""

from paperloom.cli import main

main()
