"""CLI entry point for the corpus jobs: ``python -m panelcast.llm JOB DATA_DIR``."""

import sys

from panelcast import cli
from panelcast.llm import jobs

if __name__ == "__main__":
    sys.exit(cli.main(offered=cli.discover_jobs([jobs])))
