"""CLI entry point for ``python -m askmill`` and ``spark-submit``."""

from askmill.cli import main

if __name__ == "__main__":
    main()
