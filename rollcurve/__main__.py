"""CLI entry point, also used as the application script for ``spark-submit``."""

from rollcurve.cli import main

if __name__ == "__main__":
    main()
