"""Entry point for ``python -m strikelens`` and for ``spark-submit``."""

from strikelens.cli import main

if __name__ == "__main__":
    main()
