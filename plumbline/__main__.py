"""Entry point for `python -m plumbline` and `spark-submit`."""

from plumbline.cli import main

if __name__ == "__main__":
    main()
