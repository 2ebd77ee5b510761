"""Entry point for ``python -m kilowatch`` and ``spark-submit kilowatch/__main__.py``."""

from kilowatch.cli import main

main()
