"""Entry point for `python -m tallyweir` and `spark-submit tallyweir/__main__.py`."""

from tallyweir.cli import main

if __name__ == "__main__":
    main()
