"""Command-line entry point for the corpus jobs."""

from gristwork.cli import main
from gristwork.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
