"""The ``python -m skywx.llm`` CLI. Each subcommand is a thin wrapper around the corpus operators."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from pyspark.sql import SparkSession

from skywx.cli import run_in_session
from skywx.cli.arguments import add_command, add_sink_argument
from skywx.llm import queries
from skywx.llm.packing import assemble_sequences, pack_pieces
from skywx.llm.secret_scan import scan_secrets
from skywx.llm.tokenization import tokenize_and_split
from skywx.llm.url_filter import ALLOW, BLOCK, judge_urls
from skywx.sources.sinks import write_to_sink

REPORTS = {
    report.__name__: report
    for report in (
        queries.benchmark_contamination,
        queries.document_languages,
        queries.document_licenses,
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.packed_sequences,
        queries.quality_scores,
        queries.secret_findings,
        queries.toxicity_scores,
        queries.url_verdicts,
    )
}


def build_parser() -> ArgumentParser:
    """Build the argument parser. The parsed namespace exposes the command handler as ``run(spark, arguments)``."""
    parser = ArgumentParser(
        prog="python -m skywx.llm", description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    report = add_command(subparsers, "report", run_report)
    report.add_argument(
        "name", choices=REPORTS, metavar="NAME", help=", ".join(REPORTS)
    )
    report.add_argument(
        "--data",
        required=True,
        metavar="DIR",
        help="folder that holds the input tables",
    )

    secrets = add_command(subparsers, "scan-secrets", run_secret_scan)
    secrets.add_argument(
        "--versions",
        required=True,
        metavar="PATH",
        help="Parquet with text and the path columns",
    )
    secrets.add_argument(
        "--ledger", required=True, metavar="DIR", help="what earlier runs have scanned"
    )
    secrets.add_argument(
        "--path-columns",
        nargs="+",
        default=["doc_id"],
        metavar="NAME",
        help="(default: doc_id)",
    )

    urls = add_command(subparsers, "judge-urls", run_url_filter)
    urls.add_argument(
        "--pages", required=True, metavar="PATH", help="Parquet with page_id and url"
    )
    urls.add_argument(
        "--rules",
        required=True,
        metavar="PATH",
        help="Parquet with verdict, host and path",
    )
    urls.add_argument(
        "--default",
        choices=(ALLOW, BLOCK),
        default=ALLOW,
        help="the verdict where no rule fits",
    )

    pack = add_command(subparsers, "pack", run_packing)
    pack.add_argument(
        "--documents",
        required=True,
        metavar="PATH",
        help="Parquet with doc_id and text",
    )
    pack.add_argument(
        "--tokenizer", required=True, metavar="FILE", help="a tokenizer in JSON"
    )
    pack.add_argument(
        "--tokens",
        type=int,
        default=queries.SEQUENCE_TOKENS,
        help="per sequence (default: %(default)s)",
    )
    pack.add_argument(
        "--end-id",
        type=int,
        default=queries.END_OF_DOCUMENT_ID,
        help="(default: %(default)s)",
    )

    for subparser in (report, secrets, urls, pack):
        add_sink_argument(subparser)
    return parser


def run_report(spark: SparkSession, arguments: Namespace) -> None:
    """Run a corpus report on the tables in a data directory and write the result to the sink."""
    write_to_sink(REPORTS[arguments.name](spark, arguments.data), arguments.to)


def run_secret_scan(spark: SparkSession, arguments: Namespace) -> None:
    """Report secrets across all versions, incrementally scanning only content not yet recorded in the ledger."""
    versions_df = spark.read.parquet(arguments.versions)
    write_to_sink(
        scan_secrets(versions_df, arguments.ledger, arguments.path_columns),
        arguments.to,
    )


def run_url_filter(spark: SparkSession, arguments: Namespace) -> None:
    """Evaluate page URLs against a table of allow and block rules."""
    pages_df, rules_df = map(spark.read.parquet, (arguments.pages, arguments.rules))
    write_to_sink(judge_urls(pages_df, rules_df, arguments.default), arguments.to)


def run_packing(spark: SparkSession, arguments: Namespace) -> None:
    """Tokenize documents and pack the token IDs into training sequences."""
    docs = spark.read.parquet(arguments.documents)
    chunks_df = tokenize_and_split(
        docs, arguments.tokenizer, arguments.tokens, arguments.end_id
    )
    write_to_sink(
        assemble_sequences(pack_pieces(chunks_df, arguments.tokens)), arguments.to
    )


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    run_in_session(build_parser().parse_args(argv))
