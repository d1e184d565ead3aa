"""Filtering URLs by rules and by a ratio of character language models, with built-in functions only.

The URLs that a rule decides train two variable-order Markov models, one of accepted and one of rejected
URLs. Every other URL is judged by the difference of its log-likelihoods per character, which a held-out
part of the decided URLs calibrates into a probability. The models are tables that grow with the data.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    exp,
    explode,
    left,
    length,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    regexp_extract,
    regexp_extract_all,
    right,
    sequence,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
    zeroifnull,
)

from priceloom.llm.learning import fit_logistic
from priceloom.operators.skew import skew_join
from priceloom.scratch import materialize

ALLOW, BLOCK = VERDICTS = ("allow", "block")

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_START, _END = "\x02", "\x03"
_UNSEEN_CHAR_PROBABILITY = 1 / 256
_CALIBRATION_FOLDS = 5


@dataclass(frozen=True)
class Rule:
    """A verdict for the URLs of a lower-case `host` and all its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """Per verdict, the count of each `event` (a context and its next character) and the totals of each `context`."""

    events: DataFrame
    contexts: DataFrame
    max_order: int


def _match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    def if_fits(rule: Rule) -> Column:
        fits = ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(
            rule.path
        )
        return when(
            fits,
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )

    longest_first = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), rule.verdict == BLOCK),
        reverse=True,
    )
    return coalesce(
        *map(if_fits, longest_first),
        lit(None).cast("struct<rule: string, verdict: string>"),
    )


def _char_ngrams(max_order: int) -> Column:
    """Each character of `url`, and its end, behind the `max_order` characters that precede it."""
    padded = concat_ws("", lit(_START * max_order), "url", lit(_END))
    return explode(
        regexp_extract_all(padded, lit(f"(?s)(?=(.{{{max_order + 1}}}))."), 1)
    ).alias("gram")


def _explode_ngram_orders(grams: DataFrame, max_order: int) -> DataFrame:
    orders = grams.withColumn("order", explode(sequence(lit(0), lit(max_order))))
    return orders.withColumn("event", right("gram", col("order") + 1))


def _context() -> Column:
    return left("event", length("event") - 1).alias("context")


def fit_url_model(
    judged: DataFrame, max_order: int = 4, min_context_count: int = 3
) -> UrlModel:
    """Count the characters of all (url, verdict) rows.

    The order varies by place: a context seen fewer than `min_context_count` times gives way to a shorter one.
    """
    grams = judged.select("verdict", _char_ngrams(max_order)).groupBy("gram")
    counted = _explode_ngram_orders(
        grams.agg(*(count_if(col("verdict") == v).alias(v) for v in VERDICTS)),
        max_order,
    )
    events = materialize(
        counted.groupBy("event").agg(*(F.sum(v).alias(v) for v in VERDICTS))
    )
    contexts = events.groupBy(_context()).agg(
        *(F.sum(v).alias(f"{v}_total") for v in VERDICTS),
        *(count_if(col(v) > 0).alias(f"{v}_kinds") for v in VERDICTS),
    )
    common = contexts.filter(
        col(f"{ALLOW}_total") + col(f"{BLOCK}_total") >= min_context_count
    )
    return UrlModel(events, materialize(common), max_order)


def _log_probability(orders: Column, verdict: str) -> Column:
    """Witten-Bell smoothing: the more kinds of characters follow a context, the more it leans on the shorter one."""

    def refine(shorter: Column, order: Column) -> Column:
        total = order[f"{verdict}_total"]
        kinds = order[f"{verdict}_kinds"]
        return when(
            total > 0, (zeroifnull(order[verdict]) + kinds * shorter) / (total + kinds)
        ).otherwise(shorter)

    return log(aggregate(orders, lit(_UNSEEN_CHAR_PROBABILITY), refine))


def log_likelihood_ratios(urls: DataFrame, model: UrlModel, key: str) -> DataFrame:
    """For each unique `key`, the `log_ratio` per character of its `url`: above 0 if it looks more like the rejected."""
    grams = urls.select(key, _char_ngrams(model.max_order))
    orders = _explode_ngram_orders(
        materialize(grams.select("gram").distinct()), model.max_order
    ).select("*", _context())
    orders = skew_join(
        orders, model.contexts, ["context"], spread_by=["gram"], how="left"
    )
    orders = skew_join(orders, model.events, ["event"], spread_by=["gram"], how="left")
    counts = struct(
        "order",
        *(
            verdict + suffix
            for verdict in VERDICTS
            for suffix in ("", "_total", "_kinds")
        ),
    )
    by_gram = orders.groupBy("gram").agg(
        sort_array(collect_list(counts)).alias("orders")
    )
    ratio = _log_probability(col("orders"), BLOCK) - _log_probability(
        col("orders"), ALLOW
    )
    # Decimals add up alike in any order, so a verdict never depends on the partitioning.
    ratios = materialize(
        by_gram.select("gram", ratio.cast("decimal(8, 5)").alias("ratio"))
    )
    scored = skew_join(grams, ratios, ["gram"], spread_by=[key])
    return scored.groupBy(key).agg(
        (F.sum("ratio").cast("double") / count("*")).alias("log_ratio")
    )


def _calibrate_block_probability(held_out: DataFrame) -> Column:
    """Platt scaling, fitted on a histogram of `log_ratio`. Its range, not the data's size, bounds the bins."""
    bins = held_out.groupBy(F.round("log_ratio", 2)).agg(
        count_if(col("verdict") == BLOCK), count("*")
    )
    ratios, blocked, counts = np.array(sorted(bins.collect()), float).reshape(-1, 3).T
    slope, intercept = fit_logistic(
        np.column_stack([ratios, np.ones_like(ratios)]), blocked / counts, 0.01, counts
    )
    return 1 / (1 + exp(-float(slope) * col("log_ratio") - float(intercept)))


def classify_urls(
    pages: DataFrame,
    rules: Sequence[Rule],
    threshold: float = 0.5,
    max_order: int = 4,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """For each row of `pages`: its id, host, path, rule, verdict, log_ratio and block_probability.

    The longest fitting rule decides, and of two equally long ones the one that blocks. Without a rule,
    a URL is blocked if its probability is above `threshold`; if no rule fits any URL, all are allowed.
    A null URL, or one without `://`, has an empty host and path. Repeated rows and null ids are judged
    like any other row. An empty table gives no rows.
    """
    host = translate(
        regexp_extract(url_col, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )
    parsed = pages.select(
        col(id_col).alias("id"),
        col(url_col).alias("url"),
        coalesce(host, lit("")).alias("host"),
        coalesce(regexp_extract(url_col, _HOST_AND_PATH, 2), lit("")).alias("path"),
    )
    ruled = parsed.withColumn(
        "fit", _match_longest_rule(col("host"), col("path"), rules)
    )
    rows = materialize(
        ruled.select(
            *parsed.columns, "fit.*", monotonically_increasing_id().alias("row")
        )
    )

    decided = col("verdict").isNotNull()
    held_out = pmod(xxhash64("url"), lit(_CALIBRATION_FOLDS)) == 0
    model = fit_url_model(rows.filter(decided & ~held_out), max_order)
    scored = rows.join(materialize(log_likelihood_ratios(rows, model, "row")), "row")
    probability = _calibrate_block_probability(scored.filter(decided & held_out))
    verdict = coalesce("verdict", when(probability > threshold, BLOCK).otherwise(ALLOW))
    return scored.select(
        col("id").alias(id_col),
        "host",
        "path",
        "rule",
        verdict.alias("verdict"),
        "log_ratio",
        probability.alias("block_probability"),
    )
