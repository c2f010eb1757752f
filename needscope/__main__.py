"""CLI entry point for ``python -m needscope`` and ``spark-submit``."""

from needscope.cli import main

if __name__ == "__main__":
    main()
