"""Command-line entry point for the corpus jobs."""

from sensorloom.__main__ import main
from sensorloom.llm.jobs import JOBS

if __name__ == "__main__":
    main(commands=JOBS)
