"""CLI entry point: run `python -m eventlens`, or pass this file to spark-submit."""

from eventlens.cli import main

if __name__ == "__main__":
    main()
