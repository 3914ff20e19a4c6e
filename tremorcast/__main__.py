"""CLI entry point for `python -m tremorcast` and `spark-submit`."""

from tremorcast.cli import main

if __name__ == "__main__":
    main()
