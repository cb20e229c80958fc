"""Entry point for ``python -m headline_signals`` and ``spark-submit``."""

from headline_signals.cli import main

if __name__ == "__main__":
    main()
