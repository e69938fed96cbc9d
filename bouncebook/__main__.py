"""Entry point for ``python -m bouncebook`` and ``spark-submit``."""

from bouncebook.cli import main

if __name__ == "__main__":
    main()
