"""CLI entry point for the corpus queries: ``python -m permitloom.llm``."""

from permitloom.cli import main
from permitloom.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
