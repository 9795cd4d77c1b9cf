"""Run one corpus operator over a folder of Parquet tables: ``python -m starmart.llm``."""

import argparse
from collections.abc import Sequence

from starmart.llm import queries
from starmart.runtime import stage, start_session

JOBS = (
    queries.archived_pages,
    queries.token_digests,
    queries.nearest_embeddings,
    queries.source_mix,
    queries.embedding_groups,
    queries.deduplicated_lines,
    queries.repeated_strings,
    queries.quality_scores,
    queries.pseudonymized_texts,
    queries.document_groups,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, write its full result and print the first rows."""
    parser = argparse.ArgumentParser(
        prog="starmart.llm", description="Corpus operators on Spark."
    )
    commands = parser.add_subparsers(dest="name", required=True)
    for job in JOBS:
        command = commands.add_parser(job.__name__, help=job.__doc__.replace("%", "%%"))
        command.add_argument("tables", help="folder of <table>.parquet inputs")
        command.add_argument("output", help="new folder for the result as Parquet")
        command.set_defaults(job=job)
    args = parser.parse_args(argv)
    stage(
        args.job(start_session(f"starmart {args.name}"), args.tables), args.output
    ).show()


if __name__ == "__main__":
    main()
