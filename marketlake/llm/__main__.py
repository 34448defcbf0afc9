"""CLI entry point for the corpus reports: ``python -m marketlake.llm JOB --data FOLDER``."""

from marketlake.cli import main
from marketlake.jobs import jobs_of

main(jobs=jobs_of("llm"))
