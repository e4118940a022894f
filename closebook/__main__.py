"""Entry point for ``python -m closebook``."""

from closebook.cli import main

if __name__ == "__main__":
    main()
