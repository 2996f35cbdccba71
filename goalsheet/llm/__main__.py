from goalsheet.cli import run_jobs
from goalsheet.llm import jobs
from goalsheet.registry import discover_jobs

if __name__ == "__main__":
    run_jobs("goalsheet.llm", discover_jobs(jobs))
