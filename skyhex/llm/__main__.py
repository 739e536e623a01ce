"""Command-line interface for corpus processing: ``python -m skyhex.llm <plan> --data <folder>``."""

import argparse
from collections.abc import Sequence

from skyhex.llm import plans
from skyhex.session import build_session

PLANS = (
    plans.quality_verdicts,
    plans.quality_scores,
    plans.exact_copy_groups,
    plans.near_copy_groups,
    plans.texts_without_repeated_passages,
    plans.texts_without_boilerplate,
    plans.secret_findings,
    plans.packed_sequences,
    plans.sampled_segmentations,
    plans.archived_pages,
    plans.main_texts,
    plans.collocations,
    plans.embedding_clusters,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m skyhex.llm")
    subparsers = parser.add_subparsers(required=True, metavar="plan")
    for plan in PLANS:
        subparser = subparsers.add_parser(plan.__name__, help=plan.__doc__)
        subparser.add_argument(
            "--data", required=True, help="the folder with the Parquet tables"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result; else it is shown"
        )
        subparser.set_defaults(plan=plan)
    args = parser.parse_args(argv)

    result = args.plan(build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()
