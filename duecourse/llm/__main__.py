"""Run a corpus job by name: ``python -m duecourse.llm --help``."""

from duecourse.cli import main
from duecourse.llm import jobs

JOBS = (
    jobs.near_duplicate_groups,
    jobs.page_archive,
    jobs.url_verdicts,
    jobs.deduplicated_lines,
    jobs.quality_verdicts,
    jobs.packed_pieces,
    jobs.license_report,
    jobs.document_shards,
    jobs.source_mix,
    jobs.copied_passages,
)

if __name__ == "__main__":
    main(choices={job.__name__: job for job in JOBS})
