"""Build a training mix from raw documents, removing toxic text, near duplicates, benchmark overlap and secrets.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the directory containing the corpus tables.
All stages but the last preserve the input columns. Null and empty texts pass every filter but are dropped
during mixing because they contain no words. Identical rows are deduplicated, but rows with a null id are
never treated as duplicates. A null source is treated as its own source. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from priceloom.llm import corpus
from priceloom.llm.decontamination import with_benchmark_overlap
from priceloom.llm.jaccard import drop_near_duplicates
from priceloom.llm.mixing import mix
from priceloom.llm.parity import SimilarityConfig
from priceloom.llm.secrets import redact_secrets
from priceloom.llm.toxicity import fit_toxicity, toxicity_score
from priceloom.scratch import materialize
from priceloom.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the corpus labels and drop the documents it flags as toxic."""
    model = fit_toxicity(corpus.TOXIC.examples(spark, sf_dir))
    return docs.filter(toxicity_score(col("text"), model) < corpus.DECISION_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id document in each near-duplicate cluster (80% Jaccard similarity on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words of a benchmark item, or a shorter item in full."""
    nested_docs = docs.select(struct("*").alias("document"), "text")
    overlap_df = with_benchmark_overlap(
        nested_docs, corpus.read_table(spark, sf_dir, "benchmark")
    )
    return overlap_df.filter("overlap.n_hit = 0").select("document.*")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets without dropping documents, and update `n_chars` where the text changes."""
    masked = redact_secrets(col("text"))
    n_chars = when(masked != col("text"), length(masked)).otherwise(col("n_chars"))
    return docs.withColumns({"text": masked, "n_chars": n_chars})


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill each source's word budget. Return one row per document and `epoch`, with the words used in `taken`."""
    return mix(docs, corpus.assign_source_weights(docs), corpus.MIX_CONFIG).withColumn(
        "n_chars", length("text").cast("long")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result to the shared directory before the next stage reads it."""
    docs = corpus.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "inputs",
        help="the folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
