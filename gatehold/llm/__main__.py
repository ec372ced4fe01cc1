"""Command-line entry point for the corpus jobs: ``python -m gatehold.llm JOB TABLES``."""

from gatehold.catalog import discover_jobs
from gatehold.cli import main
from gatehold.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
