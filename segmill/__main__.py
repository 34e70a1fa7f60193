"""Entry point for ``python -m segmill`` and ``spark-submit``."""

from segmill.cli import main

if __name__ == "__main__":
    main()
