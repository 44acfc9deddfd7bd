"""``python -m spokehouse.llm COMMAND INPUT OUTPUT`` runs one corpus operator as a Spark job.

Inputs and outputs are Parquet tables, except for folders of WARC or token files. What one command
writes the next can read, and none replaces an output that exists.
"""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from spokehouse.llm import (
    line_runs,
    minhash,
    mixing,
    packing,
    quality,
    spot_signatures,
    warc,
)
from spokehouse.llm.extraction import extract_main_text
from spokehouse.llm.prefix_forest import find_nearest_neighbours
from spokehouse.llm.token_files import write_token_files
from spokehouse.session import get_session

# A command returns the table to store, or nothing if it has written its own files.
Command = Callable[[SparkSession, Namespace], DataFrame | None]


def archive(spark: SparkSession, args: Namespace) -> None:
    """Store pages (page_id, url, html) as WARC files, each payload once."""
    warc.write_warc(spark.read.parquet(args.input), args.output, datetime.now(UTC))


def read_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn a folder of WARC files into a table of records."""
    return warc.read_warc(spark, args.input)


def extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn pages (page_id, url, html) into documents (doc_id, url, text)."""
    texts = extract_main_text(spark.read.parquet(args.input))
    return texts.selectExpr("page_id AS doc_id", "url", "text")


def keep_good(spark: SparkSession, args: Namespace) -> DataFrame:
    """Learn from rated documents, and keep those that likely reach a grade."""
    docs = spark.read.parquet(args.input)
    model = quality.train_grade_model(docs, spark.read.parquet(args.ratings))
    return quality.filter_by_grade(docs, model, args.min_grade, args.min_probability)


def dedup_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete the runs of lines that occurred earlier in the corpus."""
    docs = spark.read.parquet(args.input)
    return line_runs.remove_repeated_runs(docs, args.min_lines, args.min_chars)


def dedup_documents(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document of each group of near copies."""
    return minhash.drop_near_duplicates(spark.read.parquet(args.input))


def match_fingerprints(spark: SparkSession, args: Namespace) -> DataFrame:
    """Group the documents whose spot signatures are mostly the same."""
    fingerprints = spot_signatures.compute_spot_signatures(
        spark.read.parquet(args.input)
    )
    return spot_signatures.cluster_fingerprints(fingerprints, args.threshold)


def mix(spark: SparkSession, args: Namespace) -> DataFrame:
    """Repeat or leave out documents until each source has its weight."""
    docs = spark.read.parquet(args.input)
    weights = spark.read.parquet(args.weights)
    options = {"share": args.share, "max_epochs": args.max_epochs, "seed": args.seed}
    plan = mixing.plan_mix(mixing.measure_documents(docs), weights, **options)
    return mixing.apply_mix(docs, plan)


def search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the vectors (vec_id, embedding) with the largest inner product for each query."""
    queries = spark.read.parquet(args.queries)
    vectors = spark.read.parquet(args.input)
    return find_nearest_neighbours(queries, vectors, args.neighbours)


def tokenize(spark: SparkSession, args: Namespace) -> None:
    """Store documents as compressed token files, in the order of their ids."""
    write_token_files(
        spark.read.parquet(args.input), args.output, args.vocabulary, args.end_id
    )


def pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tokenize documents and pack them into training sequences."""
    docs = spark.read.parquet(args.input)
    pieces = packing.pack_documents(docs, args.vocabulary, args.end_id, args.capacity)
    return packing.join_sequences(pieces)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command that ``argv`` names and store its result."""
    args = _build_parser().parse_args(argv)
    if (result := args.command(get_session(), args)) is not None:
        result.write.parquet(args.output)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="spokehouse.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command) -> Callable:
        """Declare a command, and give the function that adds an option to it."""
        name = command.__name__.replace("_", "-")
        purpose = command.__doc__
        own = commands.add_parser(name, help=purpose, description=purpose)
        own.add_argument("input")
        own.add_argument("output")
        own.set_defaults(command=command)
        return own.add_argument

    def add_tokenizing(command: Command) -> Callable:
        option = add(command)
        option(
            "--vocabulary",
            required=True,
            help="a tokenizers file that every executor can open",
        )
        option(
            "--end-id",
            type=int,
            required=True,
            help="the id that follows each document",
        )
        return option

    for command in (archive, read_archive, extract, dedup_documents):
        add(command)
    option = add(keep_good)
    option(
        "--ratings", required=True, help="a table of doc_id and grade; higher is better"
    )
    option("--min-grade", type=int, required=True)
    option("--min-probability", type=float, default=0.5)
    option = add(dedup_lines)
    option("--min-lines", type=int, default=3)
    option("--min-chars", type=int, default=200)
    option = add(match_fingerprints)
    option("--threshold", type=float, default=0.75)
    option = add(mix)
    option("--weights", required=True, help="a table of source and weight")
    option(
        "--share",
        type=float,
        default=1.0,
        help="the size of the mix over that of the input",
    )
    option("--max-epochs", type=int, default=3)
    option("--seed", type=int, default=0)
    option = add(search)
    option("--queries", required=True, help="a table of vec_id and embedding")
    option("--neighbours", type=int, default=20)
    add_tokenizing(tokenize)
    option = add_tokenizing(pack)
    option("--capacity", type=int, default=2048)
    return parser


if __name__ == "__main__":
    main()
