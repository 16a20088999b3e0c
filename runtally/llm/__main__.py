"""Apply one corpus operator to a source's tables, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from runtally.llm import queries
from runtally.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        queries.deduplicated_lines,
        queries.archived_pages,
        queries.contaminated_documents,
        queries.near_duplicate_groups,
        queries.document_licenses,
        queries.toxicity_scores,
        queries.quality_scores,
        queries.url_verdicts,
        queries.embedding_groups,
        queries.packed_documents,
        queries.infilling_examples,
        queries.compressed_embeddings,
        queries.document_lengths,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="python -m runtally.llm", description=__doc__)
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--source",
        required=True,
        help="folder of Parquet tables, or catalog:<database>",
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](build_session(args.job), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
