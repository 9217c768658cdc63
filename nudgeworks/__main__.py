"""Entry point for ``python -m nudgeworks`` and ``spark-submit``."""

from nudgeworks.cli import main

main()
