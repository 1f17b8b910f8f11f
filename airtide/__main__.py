"""Entry point for ``python -m airtide`` and ``spark-submit``."""

from airtide.cli import main

if __name__ == "__main__":
    main()
