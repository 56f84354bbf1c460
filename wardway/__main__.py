"""Run a job with ``python -m wardway``, or pass this file to ``spark-submit``."""

from wardway.cli import main

if __name__ == "__main__":
    main()
