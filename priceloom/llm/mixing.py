"""Mixing sources to target weights, with built-in functions only.

Each source gets a budget of words. Its documents are put in hash order, and the budget is spent along
their prefix sums: on whole epochs first, then on the start of one more, up to the exact word.
Only ids and sizes are sorted. The texts are never shuffled for it.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    count_if,
    format_string,
    greatest,
    least,
    lit,
    nanvl,
    posexplode,
    regexp_count,
    regexp_substr,
    struct,
    when,
    xxhash64,
)

from priceloom.llm.prefix_sums import group_key, with_prefix_sums
from priceloom.operators.numbering import split_into_sorted_blocks
from priceloom.operators.skew import skew_join
from priceloom.scratch import materialize

_WHITESPACE = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class MixConfig:
    """The mix holds `scale` times the words of the corpus, and no source more than `max_epochs` times its own."""

    scale: float = 1.0
    max_epochs: int = 4
    seed: int = 0
    id_col: str = "doc_id"
    source_col: str = "source"
    text_col: str = "text"


def word_count(text: Column) -> Column:
    """The number of runs without ASCII white space; 0 for null."""
    return coalesce(regexp_count(text, lit(f"[^{_WHITESPACE}]+")), lit(0)).cast("long")


def _first_words(text: Column, count: Column) -> Column:
    return regexp_substr(
        text, format_string(f"^(?:[{_WHITESPACE}]*+[^{_WHITESPACE}]++){{%d}}+", count)
    )


def _sort_columns(recipe: MixConfig) -> list[Column]:
    return [
        group_key(recipe.source_col),
        xxhash64(lit(recipe.seed), recipe.id_col).alias("key"),
        col(recipe.id_col).alias("id"),
        word_count(col(recipe.text_col)).alias("size"),
    ]


def _allocate_word_budgets(sources: DataFrame, recipe: MixConfig) -> Column:
    """Share the words by weight, and share out again what exceeds a source's limit, until nothing does."""
    limit = col("source_size") * recipe.max_epochs
    share, n_full = lit(0.0), -1
    while True:
        full = share > limit
        now_full, words_left, open_weight = sources.agg(
            count_if(full),
            F.sum("source_size") * recipe.scale - F.sum(when(full, limit).otherwise(0)),
            F.sum(when(~full, col("weight"))),
        ).first()
        if now_full <= n_full or not open_weight:
            return least(share, limit.cast("double"))
        share = float(words_left) * col("weight") / open_weight
        n_full = now_full


def _with_offsets_and_budgets(
    docs: DataFrame, weights: DataFrame, recipe: MixConfig
) -> DataFrame:
    """Each document's size and place in its source, with the source's whole `epochs` and the `rest` of its budget."""
    blocks = split_into_sorted_blocks(
        materialize(docs.select(_sort_columns(recipe))), ["group", "key", "id", "size"]
    )
    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    sizes = blocks.groupBy("group").agg(F.sum("size").alias("source_size"))
    given = weights.groupBy(group_key(recipe.source_col)).agg(
        F.max(weight).alias("weight")
    )
    sources = materialize(sizes.join(given, "group", "left").fillna({"weight": 0.0}))

    words = F.round("target").cast("long")
    epoch = greatest("source_size", lit(1))
    budgets = sources.withColumn(
        "target", _allocate_word_budgets(sources, recipe)
    ).withColumns({"epochs": call_function("div", words, epoch), "rest": words % epoch})
    per_block = blocks.select("group", "_block").distinct().join(budgets, "group")
    return with_prefix_sums(blocks, "size").join(per_block, ["group", "_block"])


def _last_epoch_words() -> Column:
    return least(greatest(col("rest") - col("before"), lit(0)), "size")


def plan_mix(
    docs: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> DataFrame:
    """For each row of `docs`: its id, size, source_size, target, taken and source.

    `weights` has the source column and `weight`. `taken` counts the document's words in the mix, repeats
    included. Over a source it adds up to the `target`, rounded to a whole word. Reruns agree.

    Null is a source like any other. A source without a positive weight gets nothing, and of several
    weights the highest counts. A null text has no words. Repeated rows and rows with null ids are
    documents of their own. An empty table gives an empty plan.
    """
    return _with_offsets_and_budgets(docs, weights, recipe).select(
        col("id").alias(recipe.id_col),
        "size",
        "source_size",
        "target",
        (col("epochs") * col("size") + _last_epoch_words()).alias("taken"),
        col("group.value").alias(recipe.source_col),
    )


def mix(
    docs: DataFrame, weights: DataFrame, recipe: MixConfig = MixConfig()
) -> DataFrame:
    """The mix that `plan_mix` describes: each row of `docs` once for every `epoch` that takes it, counted from 0.

    `taken` is the number of words in the row's text. One document per source may be cut short, where the
    budget ends. Documents without words are left out. Columns named `epoch` or `taken` are replaced.
    """
    placed = _with_offsets_and_budgets(docs, weights, recipe)
    keys = placed.groupBy("group", "key", "epochs", "rest").agg(
        F.min("before").alias("start"), F.sum("size").alias("words")
    )
    into_key = col("rest") - col("start")
    cuts = keys.filter((into_key >= 0) & (into_key < col("words")))
    cuts = materialize(
        cuts.select("group", "epochs", col("key").alias("cut"), into_key.alias("rest"))
    )
    rows = docs.select(struct("*").alias("row"), *_sort_columns(recipe))

    repeats = when(
        col("size") > 0, col("epochs") + (col("key") < col("cut")).cast("long")
    ).cast("int")
    whole = skew_join(rows, cuts, ["group"], spread_by=["key"]).select(
        "row", posexplode(array_repeat("size", repeats)).alias("epoch", "taken")
    )

    # The budget ends within one key. That is one document, unless its id is repeated.
    earlier = (
        Window.partitionBy("group")
        .orderBy("id", "size")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    at_cut = rows.join(cuts.withColumnRenamed("cut", "key"), ["group", "key"])
    at_cut = at_cut.withColumn("before", coalesce(F.sum("size").over(earlier), lit(0)))
    shortened = _first_words(col("row")[recipe.text_col], col("taken"))
    partial = (
        at_cut.withColumn("taken", _last_epoch_words())
        .filter("taken > 0")
        .select(
            col("row").withField(recipe.text_col, shortened),
            col("epochs").cast("int"),
            "taken",
        )
    )

    kept = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("epoch", "taken")
    ]
    return whole.union(partial).select(*kept, "epoch", "taken")
