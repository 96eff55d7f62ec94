"""Command-line entry point: ``python -m kinloom.llm JOB --option value``."""

from kinloom.__main__ import main
from kinloom.llm import jobs, queries

MODULES = (jobs, queries)

if __name__ == "__main__":
    main(modules=MODULES)
