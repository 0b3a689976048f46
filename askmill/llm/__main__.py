"""CLI entry point for ``python -m askmill.llm`` and ``spark-submit``."""

from askmill.llm.cli import main

if __name__ == "__main__":
    main()
