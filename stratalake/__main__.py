"""CLI entry point for ``python -m stratalake`` and spark-submit."""

from stratalake.cli import main

if __name__ == "__main__":
    main()
