"""Run a corpus job with ``python -m wardway.llm``, or pass this file to ``spark-submit``."""

from wardway import cli
from wardway.llm import jobs

if __name__ == "__main__":
    cli.main(jobs=cli.discover_jobs(jobs))
