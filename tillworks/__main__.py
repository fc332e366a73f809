"""Entry point for ``python -m tillworks`` and ``spark-submit``."""

from tillworks.cli import main

if __name__ == "__main__":
    main()
