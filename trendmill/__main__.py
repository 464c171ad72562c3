"""Entry point for ``python -m trendmill`` and ``spark-submit``."""

from trendmill.cli import main

main()
