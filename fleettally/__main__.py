"""CLI entry point for ``python -m fleettally``."""

from fleettally.cli import main

if __name__ == "__main__":
    main()
