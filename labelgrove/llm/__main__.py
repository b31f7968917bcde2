"""CLI entry point for the corpus jobs: ``python -m labelgrove.llm JOB DATA_DIR``."""

from labelgrove.cli import main
from labelgrove.llm import jobs

JOBS = (
    jobs.toxicity_scores,
    jobs.benchmark_overlap,
    jobs.fertility_verdicts,
    jobs.quality_scores,
    jobs.source_mix,
    jobs.url_verdicts,
    jobs.near_duplicate_groups,
    jobs.formatted_conversations,
    jobs.secret_findings,
    jobs.texts_without_boilerplate,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
