"""Entry point for ``python -m feedlake`` and ``spark-submit``."""

from feedlake.cli import main

if __name__ == "__main__":
    main()
