"""Run a query from the command line: ``python -m millrace.llm QUERY DATA_DIR``."""

from millrace.__main__ import collect_jobs, main
from millrace.llm import queries

if __name__ == "__main__":
    main(jobs=collect_jobs([queries]))
