"""CLI entry point for ``python -m lendcart`` or ``spark-submit lendcart/__main__.py``."""

from lendcart.cli import main

if __name__ == "__main__":
    main()
