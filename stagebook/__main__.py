"""CLI entry point for ``python -m stagebook`` and ``spark-submit stagebook/__main__.py``."""

from stagebook.cli import main

if __name__ == "__main__":
    main()
