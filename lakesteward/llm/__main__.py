"""CLI entry point for the corpus jobs: ``python -m lakesteward.llm --help``."""

from lakesteward.cli import main
from lakesteward.llm import jobs
from lakesteward.registry import discover_jobs

main(jobs=discover_jobs(jobs))
