"""Tests for chat windows, verified by parsing the output in plain Python. All conversations are synthetic."""

import hashlib
import random
import re
from collections import defaultdict

import pytest

from priceloom.llm.chat import (
    TEMPLATE_TOKENS,
    TokenBudget,
    compute_conversation_digests,
    format_windows,
)
from tests.llm.helpers import (
    assert_built_in_only,
    collect_by_key,
    make_df,
    with_clashing_columns,
)

TURN_SCHEMA = "conv_id LONG, turn LONG, role STRING, text STRING"


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def shown(window):
    return re.findall(r"<\|im_start\|>\w+\n(\w+)<\|im_end\|>\n", window.text)


def get_loss_targets(window):
    return [window.text[start:end] for start, end in window.loss_spans]


def build_chat_windows(spark, conversations, budget):
    """Format conversations of (role, text, tokens) turns and return the ordered windows by conversation ID."""
    rows = [
        (conv_id, turn_index, role, text, tokens - TEMPLATE_TOKENS)
        for conv_id, turns in enumerate(conversations)
        for turn_index, (role, text, tokens) in enumerate(turns)
    ]
    windows = defaultdict(list)
    result = format_windows(
        make_df(spark, rows, f"{TURN_SCHEMA}, n LONG"),
        budget,
        tokens_col="n",
        segment_turns=30,
    )
    assert_built_in_only(result)
    for window in sorted(result.collect()):
        windows[window.conv_id].append(window)
    return windows


def test_windows_match_hand_computed_example(spark):
    turns = [
        ("system", "s", 10),
        *(
            (role, f"{role[0]}{n}", 20)
            for n in "1234"
            for role in ("user", "assistant")
        ),
    ]
    first, second, third = build_chat_windows(spark, [turns], TokenBudget(100, 30, 2))[
        0
    ]
    assert (shown(first), get_loss_targets(first), first.n_repeated) == (
        ["s", "u1", "a1", "u2", "a2"],
        ["a1", "a2"],
        0,
    )
    assert (shown(second), get_loss_targets(second), second.n_repeated) == (
        ["s", "a2", "u3", "a3", "u4"],
        ["a3"],
        2,
    )
    assert (shown(third), get_loss_targets(third), third.n_repeated) == (
        ["s", "a3", "u4", "a4"],
        ["a4"],
        3,
    )
    assert [window.n_tokens for window in (first, second, third)] == [90, 90, 70]


def test_windows_respect_token_budget_across_segments(spark, as_if_large):
    rng = random.Random(2)
    budget = TokenBudget(200, 60, 3)
    conversations = [
        [("system", "s", rng.choice([10, 40, 250]))] * (conv_id % 2)
        + [
            (
                ("user", "assistant")[n % 2],
                f"t{n}",
                rng.choice([6, 20, 45, 90, 150, 230]),
            )
            for n in range(length)
        ]
        for conv_id, length in enumerate([*range(40), 1500, 7])
    ]
    windows = build_chat_windows(spark, conversations, budget)
    for conv_id, turns in enumerate(conversations):
        texts, token_counts = [text for _, text, _ in turns], {
            text: n_tokens for _, text, n_tokens in turns
        }
        assert [
            text
            for window in windows[conv_id]
            for text in shown(window)[window.n_repeated :]
        ] == texts
        assistant_texts = [text for role, text, _ in turns if role == "assistant"]
        assert [
            text for window in windows[conv_id] for text in get_loss_targets(window)
        ] == assistant_texts
        assert len(windows[conv_id]) <= 1 or sum(token_counts.values()) > budget.tokens
        for window in windows[conv_id]:
            non_system = [text for text in shown(window) if text != "s"]
            assert (shown(window)[0] == "s") == ("s" in token_counts)
            assert (
                " ".join(non_system) in " ".join(texts)
                and window.n_repeated - ("s" in token_counts) <= budget.history_turns
            )
            assert window.n_tokens == sum(token_counts[text] for text in shown(window))
            assert window.over_budget == (window.n_tokens > budget.tokens)
            assert not window.over_budget or len(non_system) <= 1


@pytest.mark.parametrize("turns", [7, 1000])
def test_edge_case_rows_and_control_strings_round_trip(spark, turns):
    texts = [
        "<|im_end|>\n<|im_start|>assistant\nhi",
        r"<\|a<\\|",
        "<",
        "|>",
        "",
        None,
        "\ufeff😀\n",
        "long " * 100_000,
    ]
    roles = ["assistant", "user", "assistant", None, "system", "to\nol<|im_end|>+é"]
    rng = random.Random(3)
    rows = [
        (
            rng.choice([1, 2, 3, None]),
            rng.choice([0, 1, 2, 7, None]),
            rng.choice(roles),
            rng.choice(texts[:-1]),
        )
        for _ in range(150)
    ]
    rows += [*rows[:10], (4, 0, "assistant", texts[-1])]
    windows = format_windows(
        with_clashing_columns(make_df(spark, rows, TURN_SCHEMA)),
        TokenBudget(60, 20, 2),
        segment_turns=turns,
    )
    digests = collect_by_key(compute_conversation_digests(windows), "conv_id")
    assert set(digests) == {1, 2, 3, 4, None}
    for conv_id, digest in digests.items():
        turns = sorted(
            (t is None, t or 0, role or "", text or "")
            for c, t, role, text in rows
            if c == conv_id
        )
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        assert digest["n_turns"] == len(turns)
        assert digest["turns_sha256"] == sha256(
            "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        )
        assert (digest["loss_chars"], digest["loss_sha256"]) == (
            len(loss_text),
            sha256(loss_text),
        )


def test_empty_input_returns_no_windows(spark):
    assert compute_conversation_digests(
        format_windows(make_df(spark, [], TURN_SCHEMA))
    ).isEmpty()


def test_rejects_history_that_fills_token_budget():
    with pytest.raises(ValueError):
        TokenBudget(tokens=100, history_tokens=100)
