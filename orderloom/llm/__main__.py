"""Command-line entry point: ``python -m orderloom.llm JOB SOURCE RESULT``."""

import argparse
import inspect
from collections.abc import Sequence

from orderloom.cluster.session import build_session
from orderloom.llm import jobs

JOBS = (
    jobs.page_texts,
    jobs.quality_scores,
    jobs.jaccard_groups,
    jobs.passage_dedup,
    jobs.suffix_dedup,
    jobs.line_dedup,
    jobs.periodic_runs,
    jobs.embedding_groups,
    jobs.benchmark_contamination,
    jobs.source_mix,
    jobs.formatted_chats,
    jobs.shared_prefixes,
    jobs.shard_manifest,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="orderloom.llm")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=doc.splitlines()[0], description=doc
        )
        subparser.add_argument(
            "source", help="folder with the corpus's tables as <name>.parquet"
        )
        subparser.add_argument(
            "result", help="new folder for the returned rows, as Parquet"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(), args.source).write.parquet(args.result)


if __name__ == "__main__":
    main()
