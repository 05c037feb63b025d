"""Apply one corpus operator to a Parquet table, and write its result as Parquet to a folder that does not exist yet."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quotemill.llm import (
    bpe,
    fingerprints,
    language,
    packing,
    secret_scan,
    sharding,
    simhash,
    toxicity,
    url_filter,
)
from quotemill.llm.neighbours import find_nearest_neighbours
from quotemill.llm.vocabulary import Vocabulary
from quotemill.session import build_session


def fingerprint(docs: DataFrame, args: Namespace) -> None:
    """Sketch every text, for estimates of resemblance and containment."""
    docs.select(
        "doc_id", fingerprints.compute_sketch("text", args.fraction).alias("sketch")
    ).write.parquet(args.output)


def find_secrets(docs: DataFrame, args: Namespace) -> None:
    """List the spans of every text's credentials, scanning only what the ledger has not seen."""
    secret_scan.find_secrets(docs.select("doc_id", "text"), args.ledger).drop(
        "text"
    ).write.parquet(args.output)


def judge_urls(pages: DataFrame, args: Namespace) -> None:
    """Allow or block every page by rules mined from labelled URLs."""
    rules = url_filter.mine_rules(pages.sparkSession.read.parquet(args.labels))
    url_filter.classify_urls(pages.select("page_id", "url"), [], rules).drop(
        "rule"
    ).write.parquet(args.output)


def encode(docs: DataFrame, args: Namespace) -> None:
    """Turn every text into packed token ids."""
    bpe.encode(docs, Vocabulary.load(args.vocabulary)).write.parquet(args.output)


def identify_languages(docs: DataFrame, args: Namespace) -> None:
    """Predict every text's language, having learned from the documents that name theirs."""
    found = docs.select(
        "doc_id", language.fit_language_model(docs).identify("text").alias("found")
    )
    found.select("doc_id", "found.*").write.parquet(args.output)


def search(vectors: DataFrame, args: Namespace) -> None:
    """Find each query's nearest embeddings by inner product."""
    find_nearest_neighbours(
        vectors, vectors.sparkSession.read.parquet(args.queries), args.k
    ).write.parquet(args.output)


def pack(docs: DataFrame, args: Namespace) -> None:
    """Tokenize all texts and pack them into padded training sequences."""
    pieces = packing.pack_documents(
        docs, Vocabulary.load(args.vocabulary), args.capacity
    )
    packing.assemble_sequences(pieces, args.capacity).write.parquet(args.output)


def deduplicate(docs: DataFrame, args: Namespace) -> None:
    """Keep one document of each group of near duplicates."""
    simhash.drop_near_duplicates(docs, max_distance=args.max_distance).write.parquet(
        args.output
    )


def shard(docs: DataFrame, args: Namespace) -> None:
    """Shuffle all documents into shards of equal row counts."""
    sharding.write_shards(docs, args.output, args.shards, seed=args.seed)


def score_toxicity(docs: DataFrame, args: Namespace) -> None:
    """Score every text for toxicity, having learned from the labelled documents."""
    model = toxicity.fit_toxicity_model(
        toxicity.with_labels(docs, docs.sparkSession.read.parquet(args.labels))
    )
    model.scored(docs).select("doc_id", "score").write.parquet(args.output)


def build_parser() -> ArgumentParser:
    """One command per operator, named and described by its function."""
    parser = ArgumentParser(prog="python -m quotemill.llm", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        job: Callable[[DataFrame, Namespace], None], columns: str = "doc_id and text"
    ) -> ArgumentParser:
        added = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        added.add_argument("input", help=f"a table of {columns}")
        added.add_argument("output", help="a new folder")
        added.set_defaults(job=job)
        return added

    command(fingerprint).add_argument(
        "--fraction",
        type=float,
        default=fingerprints.SKETCH_FRACTION,
        help="of hashes to keep",
    )
    command(find_secrets).add_argument(
        "--ledger", required=True, help="a folder that all runs share"
    )
    command(judge_urls, "page_id and url").add_argument(
        "--labels", required=True, help="a table of url and blocked"
    )
    command(identify_languages, "doc_id, text and lang")
    command(deduplicate).add_argument(
        "--max-distance", type=int, default=simhash.MAX_HAMMING_DISTANCE, help="in bits"
    )
    command(score_toxicity).add_argument(
        "--labels", required=True, help="a table of doc_id and toxic"
    )
    searching = command(search, "vec_id and embedding")
    searching.add_argument(
        "--queries", required=True, help="a table of vec_id and embedding"
    )
    searching.add_argument("-k", type=int, default=20, help="neighbours per query")
    encoding, packed = command(encode), command(pack)
    for tokenizing in (encoding, packed):
        tokenizing.add_argument(
            "--vocabulary",
            help="a tokenizers JSON file; by default the one in TOKENIZER_DIR",
        )
    packed.add_argument(
        "--capacity",
        type=int,
        default=packing.SEQUENCE_LENGTH,
        help="tokens per sequence",
    )
    sharded = command(shard, "doc_id and any other columns")
    sharded.add_argument("--shards", type=int, required=True, help="how many to write")
    sharded.add_argument("--seed", type=int, default=0, help="decides the order")
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, in `spark` or else in a session of its own."""
    args = build_parser().parse_args(argv)
    args.job(
        (spark or build_session("quotemill-corpus")).read.parquet(args.input), args
    )


if __name__ == "__main__":
    main()
