"""Run a corpus job: ``python -m lonepine.llm JOB --input FOLDER``."""

from lonepine.cli import find_module_jobs, main
from lonepine.llm import queries

if __name__ == "__main__":
    main(jobs=find_module_jobs(queries))
