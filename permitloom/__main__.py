"""CLI entry point for ``python -m permitloom`` and ``spark-submit``."""

from permitloom.cli import main

if __name__ == "__main__":
    main()
