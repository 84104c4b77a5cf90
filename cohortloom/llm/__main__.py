"""Run one corpus job from the command line: ``python -m cohortloom.llm JOB INPUT_FOLDER``."""

from cohortloom.__main__ import main
from cohortloom.llm import jobs

if __name__ == "__main__":
    main(modules=[jobs])
