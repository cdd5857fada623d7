"""CLI entry point for ``python -m shoptide`` and ``spark-submit shoptide/__main__.py``."""

from shoptide.cli import main

if __name__ == "__main__":
    main()
