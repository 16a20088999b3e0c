"""Entry point for ``python -m runtally`` and ``spark-submit``."""

from runtally.cli import main

if __name__ == "__main__":
    main()
