"""Entry point for ``python -m millrace``; this file can also be passed to ``spark-submit``."""

from millrace.cli import main

main()
