"""Run a corpus operator on a directory of input tables and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from heftcast.llm import queries
from heftcast.session import build_session

JOBS = (
    queries.quality_scores,
    queries.language_model_scores,
    queries.page_verdicts,
    queries.documents_without_boilerplate,
    queries.near_duplicate_classes,
    queries.repeated_span_report,
    queries.benchmark_contamination,
    queries.pseudonymized_documents,
    queries.nearest_embeddings,
    queries.packed_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the requested job."""
    parser = argparse.ArgumentParser(prog="heftcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__.splitlines()[0]
        )
        job_parser.add_argument("data", help="folder of the input tables")
        job_parser.add_argument(
            "output", help="folder for the result, which must not exist yet"
        )
        job_parser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
