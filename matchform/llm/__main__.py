"""Run one corpus job from the command line: ``python -m matchform.llm JOB --input FOLDER [--output FOLDER]``."""

from matchform.__main__ import discover_jobs, main
from matchform.llm import jobs

if __name__ == "__main__":
    main(known=discover_jobs([jobs]))
