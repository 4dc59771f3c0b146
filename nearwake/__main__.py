"""CLI entry point for ``python -m nearwake`` and ``spark-submit``."""

from nearwake.cli import main

if __name__ == "__main__":
    main()
