"""CLI entry point: run `python -m fundloom`, or pass this file to spark-submit."""

from fundloom.cli import main

if __name__ == "__main__":
    main()
