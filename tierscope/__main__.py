"""CLI entry point for ``python -m tierscope`` and ``spark-submit``."""

from tierscope.cli import main

if __name__ == "__main__":
    main()
