"""Entry point for `python -m ladlehouse` and spark-submit."""

from ladlehouse.cli import main

if __name__ == "__main__":
    main()
