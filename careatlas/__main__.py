"""Entry point for ``python -m careatlas`` and ``spark-submit``."""

from careatlas.cli import main

if __name__ == "__main__":
    main()
