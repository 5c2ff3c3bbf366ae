"""CLI entry point for ``python -m chatdigest`` and ``spark-submit``."""

from chatdigest.cli import main

if __name__ == "__main__":
    main()
