"""Entry point for ``python -m duecourse`` and ``spark-submit``."""

from duecourse.cli import main

if __name__ == "__main__":
    main()
