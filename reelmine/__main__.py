"""Entry point for `python -m reelmine` and for `spark-submit`."""

from reelmine.cli import main

if __name__ == "__main__":
    main()
