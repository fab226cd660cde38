"""Build packed training sequences from raw documents: filter, deduplicate, decontaminate, redact and pack."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from earshot.llm import stages
from earshot.llm.building import build_corpus
from earshot.session import build_session
from earshot.sources.scratch import release, settled
from earshot.sources.tables import Tables

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("simhash_near_dedup", stages.keep_one_per_group),
    ("benchmark_decontamination", stages.drop_benchmark_leaks),
    ("secret_scan", stages.redact_secrets),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table in a directory that also contains ``labels`` and ``benchmark``.

    Each stage's output is materialized as Parquet in the shared directory and read back by the next stage.
    Returns one row per chunk of each retained document, with its sequence and offset.
    """
    docs = Tables(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = settled(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Write each stage's documents and the packed token ids. Rerun the same command to resume after a failure."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="the folder of the documents, labels and benchmark tables",
    )
    parser.add_argument(
        "--output", required=True, help="folder for everything that is stored"
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    args = parser.parse_args(argv)
    build_stages = [*STAGES[:-1], ("training_sequences", stages.training_sequences)]
    store = build_corpus(
        spark or build_session(args.master), build_stages, args.data, args.output
    )
    for name, n_rows in store.info["n_rows"].items():
        print(f"{name:<28}{n_rows:>15,}", *store.folders(name), sep="  ")


if __name__ == "__main__":
    main()
