"""Entry point for `python -m tillsight` and for `spark-submit`."""

from tillsight.cli import main

if __name__ == "__main__":
    main()
