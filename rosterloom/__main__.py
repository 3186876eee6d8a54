"""CLI entry point for ``python -m rosterloom`` and ``spark-submit``."""

from rosterloom.cli import main

if __name__ == "__main__":
    main()
