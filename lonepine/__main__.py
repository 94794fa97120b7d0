"""CLI entry point for ``python -m lonepine`` and ``spark-submit``."""

from lonepine.cli import main

if __name__ == "__main__":
    main()
