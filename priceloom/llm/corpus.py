"""Input tables and preprocessing configuration for the training corpus."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, crc32, lit

from priceloom import files
from priceloom.llm.learning import sample_labelled_documents
from priceloom.llm.mixing import MixConfig
from priceloom.llm.urls import ALLOW, BLOCK, Rule
from priceloom.operators.numbering import add_global_row_number

# Maximum number of labelled documents used to train a classifier.
MAX_TRAINING_ROWS = 30_000

# A classifier predicts label 1 for scores at or above this threshold.
DECISION_THRESHOLD = 0.3

URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)

MIX_CONFIG = MixConfig(scale=1.5, max_epochs=2)
SOURCE_WEIGHTS = [3, 1, 2]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet` from `data_dir`. The following tables and columns are used:

    documents (doc_id, text, source, n_chars), labels (doc_id, quality, toxic), benchmark (item_id, text),
    pages (page_id, url), embeddings (vec_id, embedding) and conversations (conv_id, turn, role, text).
    """
    return spark.read.parquet(files.join(data_dir, f"{name}.parquet"))


@dataclass(frozen=True)
class LabelConfig:
    """A label column in `labels` and the fold held out for evaluating the classifier."""

    column: str
    folds: int
    held_out_fold: int

    def held_out(self) -> Column:
        """Return whether the row's `doc_id` hashes to the held-out fold."""
        return crc32(col("doc_id").cast("string")) % self.folds == self.held_out_fold

    def examples(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Sample training examples, excluding the held-out fold."""
        labels = read_table(spark, data_dir, "labels").filter(~self.held_out())
        return sample_labelled_documents(
            read_table(spark, data_dir, "documents"),
            labels,
            self.column,
            MAX_TRAINING_ROWS,
        )


TOXIC = LabelConfig("toxic", folds=4, held_out_fold=2)
QUALITY = LabelConfig("quality", folds=5, held_out_fold=0)


def assign_source_weights(docs: DataFrame) -> DataFrame:
    """Assign `SOURCE_WEIGHTS` round-robin to the sources, sorted by code point with nulls last."""
    sources = add_global_row_number(
        docs.select("source").distinct(), [asc_nulls_last("source")], "place", start=0
    )
    weight_index = (col("place") % len(SOURCE_WEIGHTS)).cast("int")
    return sources.select("source", lit(SOURCE_WEIGHTS)[weight_index].alias("weight"))
