"""CLI entry point for the corpus jobs: ``python -m visitlens.llm JOB DATA_DIR``."""

from visitlens import llm
from visitlens.catalog import discover_jobs
from visitlens.cli import main

if __name__ == "__main__":
    main(jobs=list(discover_jobs(llm).values()))
