"""Run with ``python -m gridseer``, or pass this file to ``spark-submit``."""

from gridseer.cli import main

if __name__ == "__main__":
    main()
