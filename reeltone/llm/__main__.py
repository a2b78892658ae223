"""Run one of the training-data jobs on a directory of tables, and publish its result."""

import argparse
from collections.abc import Sequence

from reeltone.llm import jobs
from reeltone.runtime import start_session
from reeltone.sources.stored import publish

JOBS = (
    jobs.url_verdicts,
    jobs.main_texts,
    jobs.quality_verdicts,
    jobs.near_copy_classes,
    jobs.personal_data_report,
    jobs.token_round_trip,
    jobs.packed_pieces,
    jobs.chat_perspectives,
    jobs.embedding_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m reeltone.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        command = subparsers.add_parser(job.__name__, help=job.__doc__.splitlines()[0])
        command.set_defaults(job=job)
        command.add_argument("--tables", required=True)
        command.add_argument("--output", required=True)
    options = parser.parse_args(argv)
    publish(options.job(start_session(), options.tables), options.output).show(
        truncate=60
    )


if __name__ == "__main__":
    main()
