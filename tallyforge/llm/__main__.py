"""CLI entry point for the corpus jobs: `python -m tallyforge.llm <job> --input DIR --output DIR`."""

from tallyforge import cli
from tallyforge.llm.jobs import JOBS

if __name__ == "__main__":
    cli.main(jobs={job.__name__: job for job in JOBS})
