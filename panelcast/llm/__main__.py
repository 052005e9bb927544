"""Runs one corpus job from the command line."""

from panelcast.cli import main
from panelcast.llm.jobs import JOBS

if __name__ == "__main__":
    main(jobs=JOBS)
