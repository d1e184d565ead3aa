"""Finding personal data with built-in functions only, in one scan and without a shuffle.

A regular expression proposes spans, a validator such as a checksum confirms them, and the words
around a span move its score up or down.

Repeats in the patterns are possessive, and a match never starts inside a run that an earlier start
has tried. So a text of any length is read in linear time, and without deep recursion.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    conv,
    forall,
    greatest,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from priceloom.functions.binding import bind
from priceloom.llm.spans import prefix_scan

# How many characters on each side of a span count as its context.
CONTEXT_CHARS = 48
POSITIVE_CONTEXT_BOOST = 0.35
NEGATIVE_CONTEXT_PENALTY = 0.25

# Words that mark a number as something other than a person's.
NEGATIVE_CONTEXT_WORDS = (
    "version",
    "release",
    "build",
    "order",
    "invoice",
    "serial",
    "isbn",
    "sku",
    "tracking",
    "dummy",
)


def _digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _digit_sum(digits: Column, term: Callable[[Column, Column], Column]) -> Column:
    terms = transform(
        split(digits, ""), lambda digit, place: term(digit.cast("int"), place)
    )
    return aggregate(terms, lit(0), lambda total, value: total + value)


def is_card_number(match: Column) -> Column:
    """13 to 19 digits that pass the Luhn check."""

    def term(digit: Column, place: Column) -> Column:
        return (
            when(place % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    digits = _digits(match)
    return length(digits).between(13, 19) & (
        _digit_sum(reverse(digits), term) % 10 == 0
    )


def is_iban(match: Column) -> Column:
    """15 to 34 letters and digits that pass the mod-97 check of ISO 13616."""

    def shift_in(remainder: Column, symbol: Column) -> Column:
        value = conv(symbol, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    compact = replace(match, lit(" "))
    rotated = concat(substr(compact, lit(5)), left(compact, lit(4)))
    return length(compact).between(15, 34) & (
        aggregate(split(rotated, ""), lit(0), shift_in) == 1
    )


def is_routing_number(match: Column) -> Column:
    """Digits that pass the 3-7-1 check of US bank routing numbers."""
    return (
        _digit_sum(match, lambda digit, place: digit * lit([3, 7, 1])[place % 3]) % 10
        == 0
    )


def is_ip_address(match: Column) -> Column:
    """No part is above 255."""
    return forall(
        split(match, r"\."),
        lambda part: coalesce(part.try_cast("int") <= 255, lit(False)),
    )


def is_phone_number(match: Column) -> Column:
    """9 to 15 digits."""
    return length(_digits(match)).between(9, 15)


def is_social_security_number(match: Column) -> Column:
    """None of the three groups has a value that is never issued."""
    return ~match.rlike("^(?:000|666|9)|-00-|-0000$")


@dataclass(frozen=True)
class Recognizer:
    """One kind of personal data.

    `score` is that of a confirmed match without context. `clue` is the inside of a character class
    that every match holds a member of; a text without any clue needs no further look.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column] | None
    score: float
    context_words: tuple[str, ...]
    clue: str = "0-9"


_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "amex",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)

EMAIL = Recognizer(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    None,
    0.9,
    ("email", "mail", "contact", "kontakt", "courriel", "correo"),
    clue="@",
)
IP = Recognizer(
    "ip",
    r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    is_ip_address,
    0.8,
    ("ip", "address", "host", "client"),
)
CARD = Recognizer(
    "card", r"[0-9](?:[ -]?[0-9])++", is_card_number, 0.8, _CARD_CONTEXT_WORDS
)
PHONE = Recognizer(
    "phone", r"\+[0-9][ ().0-9-]+[0-9]", is_phone_number, 0.8, _PHONE_CONTEXT_WORDS
)

# These score so high that no context puts them under the default threshold.
CORE_RECOGNIZERS = (EMAIL, IP, CARD, PHONE)

RECOGNIZERS = (
    *CORE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        is_iban,
        0.85,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
    ),
    # A card number with another number right beside it. `CARD` reads both as one, which fails its check.
    Recognizer(
        "listed_card",
        r"(?<=[0-9][ -])[0-9]{13,19}(?![0-9])|(?<![0-9])[0-9]{13,19}(?=[ -][0-9])",
        is_card_number,
        0.6,
        _CARD_CONTEXT_WORDS,
    ),
    # The shapes below are common enough to count only beside a supporting word.
    Recognizer(
        "local_phone",
        r"(?<![0-9+(-])(?<![0-9] )\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
        is_phone_number,
        0.3,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "routing_number",
        r"\b[0-9]{9}\b",
        is_routing_number,
        0.25,
        ("routing", "aba", "rtn"),
    ),
    Recognizer(
        "ssn",
        r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b",
        is_social_security_number,
        0.4,
        ("ssn", "social security"),
    ),
)


def _contains_keyword(context: Column, words: Sequence[str]) -> Column:
    """1 if one of the words stands in the context, in any case, else 0."""
    choices = "|".join(rf"\Q{word}\E" for word in words)
    return (
        context.rlike(rf"(?iu)(?<!\p{{L}})(?:{choices})(?!\p{{L}})").cast("int")
        if words
        else lit(0)
    )


def _score_match(recognizer: Recognizer, before: Column, after: Column) -> Column:
    context = concat_ws(
        " ", right(before, lit(CONTEXT_CHARS)), left(after, lit(CONTEXT_CHARS))
    )
    support = POSITIVE_CONTEXT_BOOST * _contains_keyword(
        context, recognizer.context_words
    )
    doubt = NEGATIVE_CONTEXT_PENALTY * _contains_keyword(
        context, NEGATIVE_CONTEXT_WORDS
    )
    return F.round(
        least(greatest(recognizer.score + support - doubt, lit(0.0)), lit(1.0)), 2
    )


def _candidate_spans(text: Column, recognizer: Recognizer) -> Column:
    """A scored span for each confirmed match, and null for each other.

    The lengths of the matches and of the gaps between them add up to the offsets.
    """

    def describe(parts: Column, end: Column, i: Column) -> Column:
        match = parts["matches"][i]
        found = struct(
            lit(recognizer.kind).alias("kind"),
            (end - length(match)).alias("start"),
            end.alias("end"),
            _score_match(recognizer, parts["gaps"][i], parts["gaps"][i + 1]).alias(
                "score"
            ),
        )
        return when(recognizer.confirm(match), found) if recognizer.confirm else found

    def locate(parts: Column) -> Column:
        steps = transform(
            parts["matches"], lambda match, i: length(parts["gaps"][i]) + length(match)
        )
        return transform(prefix_scan(steps), lambda end, i: describe(parts, end, i))

    def of_matches(matches: Column) -> Column:
        parts = struct(
            matches.alias("matches"), split(text, recognizer.pattern).alias("gaps")
        )
        return when(size(matches) > 0, bind(parts, locate)).otherwise(array())

    return bind(regexp_extract_all(text, lit(recognizer.pattern), 0), of_matches)


def pii_spans(
    text: Column,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """The personal data in a text: an array of (kind, start, end, score), by recognizer and then by start.

    Matches of one kind are leftmost and don't overlap, and one that fails its check isn't tried again
    in part. Spans of different kinds may overlap. A null or empty text gives an empty array.
    `spans.redact` masks what was found.
    """
    clues = "".join(dict.fromkeys(recognizer.clue for recognizer in recognizers))
    proposals = concat(
        *(_candidate_spans(text, recognizer) for recognizer in recognizers)
    )
    accepted = F.filter(proposals, lambda found: found["score"] >= min_score)
    return when(text.rlike(f"[{clues}]"), accepted).otherwise(array())
