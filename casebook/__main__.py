"""Entry point for `python -m casebook` and for `spark-submit`."""

from casebook.cli import main

if __name__ == "__main__":
    main()
