"""Entry point for ``python -m gristwork`` and ``spark-submit``."""

from gristwork.cli import main

main()
