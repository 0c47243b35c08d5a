"""Command-line entry point for the text jobs: ``python -m reelrank.llm --help``."""

from reelrank.cli import main
from reelrank.jobs import discover_jobs
from reelrank.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
