"""Run one of the corpus queries over a folder of input tables, and write its rows as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from stallbook.llm import queries
from stallbook.session import cluster_session, local_session

_QUERIES = {
    query.__name__: query
    for query in (
        queries.personal_data,
        queries.toxicity_scores,
        queries.byte_bpe_round_trip,
        queries.inner_product_neighbours,
        queries.language_model_scores,
        queries.source_mix,
        queries.repeated_passages,
        queries.embedding_duplicates,
        queries.url_verdicts,
        queries.minhash_duplicates,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stallbook.llm", description=__doc__)
    parser.add_argument("query", choices=_QUERIES)
    parser.add_argument("--input", required=True, help="folder of the input tables")
    parser.add_argument("--output", required=True, help="new folder for the result")
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine and not on a cluster",
    )
    args = parser.parse_args(argv)
    spark = spark or (local_session(args.local) if args.local else cluster_session())
    _QUERIES[args.query](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
