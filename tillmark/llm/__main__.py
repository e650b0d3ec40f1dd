"""Run a corpus job from the command line: `python -m tillmark.llm --help`."""

import sys

from tillmark.cli import main
from tillmark.jobs import all_jobs

if __name__ == "__main__":
    sys.exit(main(jobs=all_jobs(("llm",))))
