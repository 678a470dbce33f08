"""Run a built-in corpus job on a data directory."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quotelake.llm import queries
from quotelake.session import create_session

JOBS = (
    queries.archived_pages,
    queries.toxicity_scores,
    queries.secret_report,
    queries.exact_copies,
    queries.near_copies,
    queries.close_fingerprints,
    queries.source_mix,
    queries.training_windows,
    queries.word_piece_counts,
    queries.token_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="quotelake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.add_argument("data_dir", help="folder of the corpus tables")
        subparser.add_argument(
            "--output",
            help="write the result to this new Parquet folder instead of showing its start",
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    result_df = args.job(
        SparkSession.getActiveSession() or create_session(), args.data_dir
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()
