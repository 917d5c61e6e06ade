"""Command-line interface for the corpus jobs: ``python -m cohortforge.llm JOB --data-dir DIR``."""

import sys

from cohortforge.command_line import main
from cohortforge.llm.queries import JOBS

if __name__ == "__main__":
    sys.exit(main(jobs=JOBS))
