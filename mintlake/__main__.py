"""Entry point for ``python -m mintlake`` and ``spark-submit``."""

from mintlake.cli import main

if __name__ == "__main__":
    main()
