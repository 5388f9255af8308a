"""Entry point for ``python -m equity_engine`` and ``spark-submit``."""

from equity_engine.cli import main

if __name__ == "__main__":
    main()
