"""Entry point for ``python -m haulbook`` and ``spark-submit``."""

from haulbook.cli import main

if __name__ == "__main__":
    main()
