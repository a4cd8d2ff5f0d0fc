"""CLI entry point for `python -m viewlake` and `spark-submit`."""

from viewlake.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
