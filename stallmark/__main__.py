"""Entry point for `python -m stallmark` and `spark-submit`."""

from stallmark.cli import main

if __name__ == "__main__":
    main()
