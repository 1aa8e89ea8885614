"""CLI entry point for ``python -m metricwatch`` and ``spark-submit``."""

from metricwatch.cli import main

if __name__ == "__main__":
    main()
