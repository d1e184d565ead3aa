"""Queries that take (spark, data_dir), run one operator over its full input table and return per-row results."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, sha2, size, transform

from priceloom.llm import corpus
from priceloom.llm.corpus import read_table
from priceloom.llm.decontamination import with_benchmark_overlap
from priceloom.llm.jaccard import similarity_join
from priceloom.llm.mixing import plan_mix
from priceloom.llm.parity import SimilarityConfig
from priceloom.llm.pii import CORE_RECOGNIZERS, pii_spans
from priceloom.llm.quality import fit_quality, fit_word_vectors, quality_score
from priceloom.llm.secrets import SECRET_PATTERNS, secret_spans
from priceloom.llm.toxicity import fit_toxicity, toxicity_score
from priceloom.llm.urls import classify_urls
from priceloom.llm.vector_search import build_index, search

# DuckDB reference implementations of two of the queries. Tests run them on the same tables and compare results.
BENCHMARK_CONTAMINATION_SQL = rf"""
WITH texts AS (
    SELECT doc_id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM (SELECT doc_id, text FROM documents UNION ALL BY NAME SELECT item_id::VARCHAR AS item_id, text FROM benchmark)
), windows AS (
    SELECT item_id, least(len(words), 10) AS width,
           unnest([array_to_string(words[i + 1 : i + 10], ' ') FOR i IN range(greatest(len(words) - 9, 1))]) AS passage
    FROM texts WHERE doc_id IS NULL AND len(words) > 0
), passages AS (
    SELECT doc_id, unnest(range(len(words) - width + 1)) AS start,
           unnest([array_to_string(words[i + 1 : i + width], ' ') FOR i IN range(len(words) - width + 1)]) AS passage
    FROM texts, (SELECT DISTINCT width FROM windows) WHERE doc_id IS NOT NULL
), hits AS (
    SELECT doc_id, count(DISTINCT place) AS n_hit, list_sort(list(DISTINCT item_id)) AS items
    FROM (SELECT *, unnest(range(start, start + width)) AS place FROM passages JOIN windows USING (passage))
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(len(items), 0) AS n_items,
       sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, items IS NOT NULL AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) WHERE doc_id IS NOT NULL
"""
JACCARD_COMPONENTS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), sets AS (
    SELECT doc_id, list_distinct(
        [array_to_string(words[i + 1 : i + 3], ' ') FOR i IN range(greatest(len(words) - 2, least(len(words), 1)))]
    ) AS shingles
    FROM texts
), members AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS reached, b.doc_id AS further FROM members a JOIN members b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), paths AS (
    SELECT doc_id, len(shingles) AS n_shingles, doc_id AS reached FROM sets
    UNION SELECT doc_id, n_shingles, further FROM paths JOIN links USING (reached)
)
SELECT doc_id, n_shingles, min(reached) AS component_id FROM paths GROUP BY doc_id, n_shingles
"""


def _build_span_report(
    docs: DataFrame, spans: Column, base_kinds: Sequence[str]
) -> DataFrame:
    """Report each document's span count per base kind, a digest of those spans, and all spans as kind:start:end."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        return array_join(
            transform(
                span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return docs.select("doc_id", spans.alias("found")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("found")).alias("spans"),
    )


def _build_score_report(
    docs: DataFrame, score: Column, label_config: corpus.LabelConfig
) -> DataFrame:
    scored = docs.select(
        "doc_id", label_config.held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= corpus.DECISION_THRESHOLD).cast("int")
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document: email and IP addresses, and card, phone and account numbers."""
    kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]
    return _build_span_report(
        read_table(spark, data_dir, "documents"), pii_spans(col("text")), kinds
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of passwords, tokens and keys in each document."""
    return _build_span_report(
        read_table(spark, data_dir, "documents"),
        secret_spans(col("text")),
        list(SECRET_PATTERNS),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of `held_out` documents are excluded from training."""
    model = fit_toxicity(corpus.TOXIC.examples(spark, data_dir))
    return _build_score_report(
        read_table(spark, data_dir, "documents"),
        toxicity_score(col("text"), model),
        corpus.TOXIC,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels of `held_out` documents are excluded from training."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality(
        corpus.QUALITY.examples(spark, data_dir), fit_word_vectors(docs)
    )
    return _build_score_report(docs, quality_score(col("text"), model), corpus.QUALITY)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for each embedding whose ID is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings), embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using the URL rules, falling back to similarity."""
    return classify_urls(read_table(spark, data_dir, "pages"), corpus.URL_RULES)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document are covered by benchmark 10-grams, and which items they match."""
    docs = with_benchmark_overlap(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return docs.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        size("overlap.items").cast("long").alias("n_items"),
        sha2(array_join("overlap.items", ","), 256).alias("items_sha256"),
        (col("overlap.n_hit") > 0).alias("contaminated"),
    )


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components (Jaccard similarity >= 0.9 on 3-word shingles)."""
    return similarity_join(
        read_table(spark, data_dir, "documents"), SimilarityConfig(words=3, percent=90)
    ).components


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words each document contributes to the training mix."""
    docs = read_table(spark, data_dir, "documents")
    return plan_mix(docs, corpus.assign_source_weights(docs), corpus.MIX_CONFIG)
