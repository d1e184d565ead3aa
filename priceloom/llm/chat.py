"""Formatting conversations as training windows of a token budget, with built-in functions only.

Prefix sums of the turns' tokens lay each conversation along a line, and a grid on that line cuts it
between turns. Every window opens with the conversation's system turn, repeats a few turns of history,
and puts the loss only on the assistant turns that are new in it.

The texts are shuffled once. Only a conversation too long for one task is first cut into segments, by a
range sort, and each segment is given the system turn and the history that its first window needs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    first,
    floor,
    greatest,
    lead,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    url_decode,
    url_encode,
    when,
    zip_with,
)

from priceloom.llm.prefix_sums import group_key
from priceloom.llm.spans import prefix_scan, span, extract_span_texts
from priceloom.operators.joins import filter_by_keys
from priceloom.operators.numbering import add_group_row_number
from priceloom.operators.sizing import broadcast_if_small
from priceloom.scratch import materialize

# The ChatML template: a turn is TURN_START, the role, a line break, the text and TURN_END.
TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TEMPLATE_TOKENS = 5

# The most turns of one conversation that a task lays out at a time.
SEGMENT_TURNS = 2_000


@dataclass(frozen=True)
class TokenBudget:
    """A window's size in `tokens`, the part of it set aside for history, and the most turns that it repeats."""

    tokens: int = 1024
    history_tokens: int = 256
    history_turns: int = 2

    def __post_init__(self):
        if not 0 <= self.history_tokens < self.tokens or self.history_turns < 0:
            raise ValueError(
                "history must be zero or more, and smaller than the window"
            )


def escape_special_tokens(text: Column) -> Column:
    """Break every `<|` with a backslash. One that already has backslashes gets one more, so this can be undone."""
    return regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo `escape`."""
    return regexp_replace(text, r"<\\(\\*+)\|", "<$1|")


def estimate_token_count(text: Column) -> Column:
    """A count that needs no tokenizer: runs of up to six letters or three digits, and every other visible sign."""
    return regexp_count(text, lit(r"\p{L}{1,6}|\p{N}{1,3}|\S"))


def format_windows(
    turns: DataFrame,
    budget: TokenBudget = TokenBudget(),
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    tokens_col: str | None = None,
    segment_turns: int = SEGMENT_TURNS,
) -> DataFrame:
    """One row per window: `id_col`, first_turn, n_repeated, n_tokens, over_budget, text and loss_spans.

    The text's first `n_repeated` turns were in an earlier window. The others are new, starting with the
    conversation's turn number `first_turn`, from 0. `loss_spans` cover the new assistant texts.
    `tokens_col` may give each text's real token count; where it is missing, the count is estimated.

    Turns are never cut. A turn that exceeds the budget by itself, or with the system turn, gets a
    window of its own that is marked `over_budget`. Only a system turn that opens its conversation is
    retained. Null roles and texts are empty, and rows with a null id are one conversation. Null order
    values come last, ties go by role and then text, and repeated rows are repeated turns.
    An empty table gives no windows.
    """
    text = coalesce(col(text_col), lit(""))
    tokens = (
        coalesce(col(tokens_col), estimate_token_count(text))
        if tokens_col
        else estimate_token_count(text)
    )
    rows = turns.select(
        col(id_col).alias("id"),
        col(order_col).alias("order"),
        coalesce(col(role_col), lit("")).alias("role"),
        text.alias("text"),
        (tokens + TEMPLATE_TOKENS).cast("long").alias("tokens"),
    )
    order = [asc_nulls_last("order"), "role", "text"]

    def whole(conversations: DataFrame) -> DataFrame:
        number = (
            row_number().over(Window.partitionBy("id").orderBy(*order)).cast("long") - 1
        )
        return _build_windows(
            conversations.withColumns({"number": number, "is_new": lit(True)}),
            ["id"],
            budget,
        )

    long = materialize(rows.groupBy("id").count().filter(col("count") > segment_turns))
    if long.isEmpty():
        return _render_windows(whole(rows), budget, id_col)
    long_ids = broadcast_if_small(long.select("id"))
    numbered = add_group_row_number(
        filter_by_keys(rows, long_ids).select("*", group_key("id")),
        ["group"],
        order,
        "number",
    )
    numbered = numbered.withColumn("number", col("number") - 1)
    segments = _assign_segments(
        numbered, long.select(group_key("id"), "count"), segment_turns, budget
    )
    windows = whole(filter_by_keys(rows, long_ids, keep=False)).union(
        _build_windows(segments, ["id", "segment"], budget)
    )
    return _render_windows(windows, budget, id_col)


def _is_system_prompt() -> Column:
    return (col("number") == 0) & (col("role") == "system")


def _assign_segments(
    turns: DataFrame, lengths: DataFrame, segment_turns: int, budget: TokenBudget
) -> DataFrame:
    """Each turn in the `segment` where it `is_new`, and in the later ones that may show it."""

    def segment_of(number: Column) -> Column:
        return floor(number / segment_turns)

    def up_to(some_turns: DataFrame, last_number: Column) -> DataFrame:
        own = segment_of(col("number"))
        copies = some_turns.select(
            *turns.columns,
            explode(sequence(own, segment_of(last_number))).alias("segment"),
        )
        return copies.withColumn("is_new", col("segment") == own)

    systems = up_to(
        turns.filter(_is_system_prompt()).join(lengths, "group"), col("count") - 1
    )
    return systems.union(
        up_to(turns.filter(~_is_system_prompt()), col("number") + budget.history_turns)
    )


def _build_windows(
    turns: DataFrame, segment: list[str], budget: TokenBudget
) -> DataFrame:
    """The `turns` that each window shows, and the number of its `first_turn` that is new.

    Cell c of the grid reaches from c strides to a whole budget beyond, so neighbours overlap by the
    history allowance. A turn joins the first cell that holds its end, or stands alone if it starts before it.
    """
    in_order = Window.partitionBy(*segment).orderBy("number")
    system_tokens = when(_is_system_prompt(), col("tokens")).otherwise(0)
    laid_out = turns.withColumns(
        {
            "end": F.sum("tokens").over(in_order),
            "reserved": F.max(system_tokens).over(in_order),
        }
    )
    stride = greatest(budget.tokens - budget.history_tokens - col("reserved"), lit(1))
    cell = greatest(ceil((col("end") - budget.tokens) / stride), lit(0))
    alone = col("end") - col("tokens") - col("reserved") < cell * stride
    placed = laid_out.withColumn(
        "home", when(_is_system_prompt(), 0).otherwise(2 * cell - alone.cast("int"))
    )

    # A turn is offered as history to the windows of the next few turns.
    ahead = (
        lead("home", steps).over(in_order)
        for steps in range(1, budget.history_turns + 1)
    )
    offered = placed.withColumn("windows", array("home", *ahead))
    members = offered.withColumn(
        "window", explode(array_distinct(array_compact("windows")))
    )
    turn = struct(
        "number", _is_system_prompt().alias("is_system"), "role", "text", "tokens"
    )
    windows = members.groupBy(*segment, "window").agg(
        F.min(
            when(col("is_new") & (col("home") == col("window")), col("number"))
        ).alias("first_turn"),
        sort_array(collect_list(turn)).alias("turns"),
    )

    system = first(F.filter("turns", lambda each: each["is_system"]))
    return (
        windows.withColumn(
            "system", system.over(Window.partitionBy(*segment).orderBy("window"))
        )
        .filter("first_turn IS NOT NULL")
        .withColumn(
            "turns",
            concat("system", F.filter("turns", lambda each: ~each["is_system"])),
        )
        .select(
            "id", "first_turn", _truncate_history(col("turns"), budget).alias("turns")
        )
    )


def _total_tokens(turns: Column) -> Column:
    return aggregate(
        turns, lit(0).cast("long"), lambda total, turn: total + turn["tokens"]
    )


def _truncate_history(turns: Column, budget: TokenBudget) -> Column:
    """Give up history, oldest first, until the window fits."""

    def is_needed(turn: Column) -> Column:
        return turn["is_system"] | (turn["number"] >= col("first_turn"))

    def tokens_from(oldest: Column) -> Column:
        return _total_tokens(
            F.filter(
                turns,
                lambda turn: is_needed(turn) | (turn["number"] >= oldest["number"]),
            )
        )

    return F.filter(
        turns, lambda turn: is_needed(turn) | (tokens_from(turn) <= budget.tokens)
    )


def _render_windows(windows: DataFrame, budget: TokenBudget, id_col: str) -> DataFrame:
    def piece(turn: Column) -> Column:
        body = escape_special_tokens(turn["text"])
        marked = concat(
            lit(TURN_START), url_encode(turn["role"]), lit("\n"), body, lit(TURN_END)
        )
        is_target = (turn["role"] == "assistant") & (
            turn["number"] >= col("first_turn")
        )
        return struct(
            marked.alias("marked"), when(is_target, length(body)).alias("target_chars")
        )

    def target(each: Column, turn_end: Column) -> Column:
        end = turn_end - len(TURN_END)
        return when(
            each["target_chars"].isNotNull(), span(end - each["target_chars"], end)
        )

    turn_ends = prefix_scan(transform("pieces", lambda each: length(each["marked"])))
    n_tokens = _total_tokens(col("turns"))
    return windows.withColumn("pieces", transform("turns", piece)).select(
        col("id").alias(id_col),
        "first_turn",
        size(F.filter("turns", lambda turn: turn["number"] < col("first_turn"))).alias(
            "n_repeated"
        ),
        n_tokens.alias("n_tokens"),
        (n_tokens > budget.tokens).alias("over_budget"),
        array_join("pieces.marked", "").alias("text"),
        array_compact(zip_with("pieces", turn_ends, target)).alias("loss_spans"),
    )


def parse_turns(text: Column) -> Column:
    """The (role, text) of each turn in a formatted window, as they were before formatting."""

    def turn(marked: Column) -> Column:
        role_and_text = split(marked, "\n", 2)
        return struct(
            url_decode(role_and_text[0]).alias("role"),
            unescape(role_and_text[1]).alias("text"),
        )

    return transform(
        regexp_extract_all(text, lit(rf"(?s)\Q{TURN_START}\E(.*?)\Q{TURN_END}\E"), 1),
        turn,
    )


def compute_conversation_digests(
    windows: DataFrame, id_col: str = "conv_id"
) -> DataFrame:
    """Read the windows back, to prove that each conversation's turns and targets came through exactly once.

    SHA-256 can't be computed in parts, so this audit, unlike the formatting, joins up each conversation's text.
    """
    new_turns = F.filter(
        parse_turns(col("text")), lambda _, place: place >= col("n_repeated")
    )
    lines = transform(
        "new_turns",
        lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n")),
    )
    targets = transform(extract_span_texts(col("text"), col("loss_spans")), unescape)
    part = struct(
        "first_turn",
        array_join(lines, "").alias("turns"),
        array_join(targets, "").alias("loss"),
    )
    conversations = (
        windows.withColumn("new_turns", new_turns)
        .groupBy(id_col)
        .agg(
            F.sum(size("new_turns")).alias("n_turns"),
            sort_array(collect_list(part)).alias("parts"),
            F.sum(length("text")).alias("formatted_chars"),
            count("*").alias("n_windows"),
        )
    )
    loss = array_join("parts.loss", "")
    return conversations.select(
        id_col,
        "n_turns",
        sha2(array_join("parts.turns", ""), 256).alias("turns_sha256"),
        length(loss).cast("long").alias("loss_chars"),
        sha2(loss, 256).alias("loss_sha256"),
        "formatted_chars",
        "n_windows",
    )
