"""Run one corpus query and write its result: python -m mealmart.llm QUERY CORPUS OUTPUT."""

import argparse
from collections.abc import Sequence

from mealmart.llm import queries
from mealmart.runtime import files, scratch
from mealmart.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.benchmark_contamination,
        queries.document_fingerprints,
        queries.page_main_text,
        queries.toxicity_scores,
        queries.deduplicated_lines,
        queries.near_duplicate_classes,
        queries.stored_token_ids,
        queries.quality_scores,
        queries.training_mix,
        queries.document_languages,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="mealmart.llm", description=__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument(
        "corpus", help="folder with documents, labels, benchmark or pages"
    )
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"mealmart {args.query}")
    files.require_path(spark, args.corpus, "corpus folder")
    with scratch.scope(spark):
        QUERIES[args.query](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
