"""Entry point for `python -m reqgauge` and `spark-submit`."""

from reqgauge.cli import main

if __name__ == "__main__":
    main()
