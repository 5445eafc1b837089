"""Pattern-based detection of direct identifiers (PII), using only Spark SQL expressions."""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    forall,
    isnotnull,
    length,
    lit,
    lower,
    regexp_replace,
    reverse,
    split,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from depotcast.llm.arrays import let, match_spans

TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    octets = split(value, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def weight_digit(digit: Column, index: Column) -> Column:
            doubled = translate(digit, "0123456789", "0246813579")
            return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

        terms = transform(split(reverse(digits), ""), weight_digit)
        return aggregate(terms, lit(0), lambda total, term: total + term) % 10 == 0

    return let(
        _extract_digits(value), lambda x: length(x).between(16, 19) & passes_luhn(x)
    )


class Recogniser(NamedTuple):
    """A rule for one kind of identifier. Only texts matching `hint` are searched for `pattern`."""

    kind: str
    hint: str
    pattern: str
    is_valid: Callable[[Column], Column]
    canonical: Callable[[Column], Column] = lower


# Possessive quantifiers, and anchoring to the start of a run or the end of the previous match, keep
# matching linear and avoid stack overflows on long runs. They do not change what is matched.
RECOGNISERS = (
    Recogniser(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
    ),
    Recogniser(
        "ip", "[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip_address
    ),
    Recogniser(
        "card", "[0-9]", r"[0-9](?:[ -]?[0-9])++", _is_card_number, _extract_digits
    ),
    Recogniser(
        "phone",
        r"\+",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(8, 15),
        _extract_digits,
    ),
)


def find_identifier_spans(text: Column, names: Sequence[str] = ()) -> Column:
    """Return ``kind, start, end, entity`` for every identifier, ordered by kind, then position.

    Kinds are detected independently and may overlap. `names` are additional words or phrases to
    protect, matched case-insensitively with the kind ``name``. ``entity`` is a hash of the
    normalised value, so different spellings of one identifier share it.
    """
    recognisers = list(RECOGNISERS)
    if any(names):
        alternation = "|".join(
            map(re.escape, sorted(filter(None, names), key=len, reverse=True))
        )
        pattern = f"(?iu)(?<!{TERM_CHARACTER})(?:{alternation})(?!{TERM_CHARACTER})"
        recognisers.append(Recogniser("name", pattern, pattern, isnotnull))
    return let(
        text, lambda col: concat(*(_apply_recogniser(col, r) for r in recognisers))
    )


def _apply_recogniser(text: Column, recogniser: Recogniser) -> Column:
    kind = lit(recogniser.kind)
    matches = match_spans(text, recogniser.pattern)
    spans = transform(
        F.filter(matches, lambda match: recogniser.is_valid(match["value"])),
        lambda match: struct(
            kind.alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            xxhash64(kind, recogniser.canonical(match["value"])).alias("entity"),
        ),
    )
    return when(text.rlike(recogniser.hint), spans).otherwise(array())
