"""CLI entry point for ``python -m clickwalk`` and spark-submit."""

from clickwalk.cli import main

if __name__ == "__main__":
    main()
