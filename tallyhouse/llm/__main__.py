"""Run a corpus plan over a folder of tables, or convert ARC archives to WARC."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from tallyhouse.llm import plans
from tallyhouse.llm.archives import convert_arc
from tallyhouse.session import build_session

PLANS = (
    plans.quality_scores,
    plans.exact_copies,
    plans.near_copies,
    plans.repeated_passages,
    plans.source_mix,
    plans.balanced_shards,
    plans.word_piece_counts,
    plans.sentence_piece_ids,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected command."""
    args = _build_parser().parse_args(argv)
    spark = build_session("tallyhouse-corpus", args.master)
    if args.plan:
        args.plan(spark, args.data).write.parquet(args.output)
    else:
        convert_arc(spark, args.data, args.output, salvage=args.salvage)


def _build_parser() -> ArgumentParser:
    io_parser = ArgumentParser(add_help=False)
    io_parser.add_argument("--data", required=True, help="folder of the input")
    io_parser.add_argument("--output", required=True, help="new folder for the result")
    parser = ArgumentParser(prog="python -m tallyhouse.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one that spark-submit set"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for plan in PLANS:
        name = plan.__name__.replace("_", "-")
        help_text = inspect.getdoc(plan).splitlines()[0]
        subparsers.add_parser(name, parents=[io_parser], help=help_text).set_defaults(
            plan=plan
        )
    convert_parser = subparsers.add_parser(
        "convert-arc", parents=[io_parser], help="Turn ARC into WARC."
    )
    convert_parser.add_argument(
        "--salvage", action="store_true", help="keep what precedes any damage"
    )
    convert_parser.set_defaults(plan=None)
    return parser


if __name__ == "__main__":
    main()
