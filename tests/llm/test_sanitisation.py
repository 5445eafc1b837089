"""Tests for redacting identifiers and the terms that disclose them. All PII here is synthetic."""

import math
import random
import re

import pytest
from pyspark.sql.functions import col, lit

from depotcast.llm.identifiers import find_identifier_spans
from depotcast.llm.sanitisation import (
    SanitisationPolicy,
    find_personal_data,
    sanitise_documents,
    compute_term_disclosures,
    term_hash,
)
from tests.llm.corpora import documents, to_sorted_tuples


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def is_card(value):
    digits = extract_digits(value)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
FRAGMENTS = [
    *"a Z @ . - + ( ) _ é 😀 0 1 25 256 0001 4111 99999999999 x@y.org 1.2.3.4".split(),
    *[" ", " ", "\n", "4111 1111-1111 1111", "+1 (555) 010-0199"],
]


def plain_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def collect_pii_spans(spark, texts):
    rows = documents(spark, texts).select(find_identifier_spans(col("text"))).collect()
    return [[tuple(span[:3]) for span in row[0]] for row in rows]


def test_spans_match_reference_patterns(spark):
    rng = random.Random(15)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 25))) for _ in range(3000)]
    texts += ["a@b.c_d@e.f", "1.2.3.4.5.6.7.8", "300.1.2.3.4", "x@y.org " * 2000]
    assert collect_pii_spans(spark, texts) == list(map(plain_spans, texts))


def test_long_repetitive_inputs_do_not_overflow_or_hang(spark):
    texts = ["a" * 300_000 + " @", "+" + "1 " * 150_000, "a@b" + ".c" * 100_000]
    assert collect_pii_spans(spark, texts) == [[], [], [("email", 0, 200_003)]]


@pytest.fixture(scope="module")
def corpus(spark):
    texts = [f"the note {n} is about the weather and mail" for n in range(300)]
    texts += [f"the Quillon oboist: ann@example.org note {n}" for n in range(6)]
    texts += [
        "the Oboist is about",
        "Quillon's mail is ANN@example.org 😀 +1 555 010 0199",
    ]
    texts += [f"the zither is 10.0.0.1 note {n}" for n in range(2)] + ["the zither"]
    texts += ["hermit 10.0.0.2"] * 5 + [
        "mail 4111111111111111@example.org and",
        None,
        "",
    ]
    return documents(spark, texts)


def test_disclosure_is_pmi_divided_by_information_content(spark, corpus):
    disclosures_df = compute_term_disclosures(corpus, SanitisationPolicy(min_texts=2))
    by_term = {row.term: row[1:] for row in disclosures_df.collect()}
    words = ("quillon", "oboist", "zither")
    quillon, oboist, zither = (
        spark.range(1).select(*(term_hash(lit(x)) for x in words)).first()
    )
    total = corpus.count()

    def expected_disclosure(joint_count, entity_count, term_count):
        pmi = math.log(total * joint_count / (entity_count * term_count))
        return pytest.approx(pmi / math.log(total / entity_count))

    assert by_term == {
        quillon: (1.0, 1.0),
        oboist: (expected_disclosure(6, 7, 7), expected_disclosure(6, 7, 7)),
        zither: (expected_disclosure(2, 2, 3), None),
    }


def test_quasi_identifiers_are_generalised_or_removed(corpus):
    policy = SanitisationPolicy(broader_terms={"Oboist": "musician"}, min_texts=2)
    result_df = find_personal_data(corpus, policy)
    rows = result_df.orderBy("doc_id").collect()
    assert not any(row.spans for row in rows[:300])
    assert [row.text for row in (*rows[305:312], *rows[-3:])] == [
        "the [removed] musician: [email] note 5",
        "the musician is about",
        "[removed]'s mail is [email] 😀 [phone]",
        "the [word] is [ip] note 0",
        "the [word] is [ip] note 1",
        "the zither",
        "hermit [ip]",
        "mail [email] and",
        None,
        "",
    ]
    assert rows[300].spans == [
        ("email", 20, 35),
        ("generalised", 12, 18),
        ("removed", 4, 11),
    ]
    assert rows[-3].spans == [("email", 5, 33), ("card", 5, 21)]
    assert not re.search(
        "Python|Arrow", result_df._jdf.queryExecution().executedPlan().toString()
    )


def test_sanitises_named_entities_with_nulls_and_duplicates_without_broadcast(spark):
    rows = [
        (1, "Grey Pox needs zorvex"),
        (1, "zorvex, for grey pox"),
        (None, "zorvex GREY POX!"),
    ]
    rows += [(2, "greypox needs rest"), (2, "greypox needs rest"), (3, None)]
    masked = [(1, "[name] needs [removed]"), (1, "[removed], for [name]")]
    masked.append((None, "[removed] [name]!"))
    policy = SanitisationPolicy(names=["grey pox"], min_texts=2, max_broadcast_terms=0)
    sanitised_df = sanitise_documents(documents(spark, rows), policy)
    assert to_sorted_tuples(sanitised_df.collect()) == to_sorted_tuples(
        documents(spark, masked + rows[3:]).collect()
    )


def test_redacts_rare_word_only_near_an_email_address(spark):
    filler = " ".join(["write to"] * 6)
    texts = [f"Zither {filler} Quillon at ann@example.org", *[f"{filler} at"] * 20]
    actual = find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in actual] == [
        f"Zither {filler} [removed] at [email]",
        *texts[1:],
    ]


@pytest.mark.parametrize("near", [0, 2])
def test_redacts_distant_term_cooccurring_with_recurring_email_address(spark, near):
    filler = " ".join(["write to"] * 6)
    prefixes = [f"{filler} Quillon ann@example.org"] * near
    prefixes += [f"Quillon {filler} ann@example.org"] * (6 - near)
    texts = [f"{prefix} note {n}" for n, prefix in enumerate(prefixes)]
    texts += [texts[-1], "ann", *(f"{filler} note {n % 6}" for n in range(200))]
    actual = find_personal_data(documents(spark, texts)).orderBy("doc_id").collect()
    assert [row.text for row in actual] == [
        text.replace("Quillon", "[removed]").replace("ann@example.org", "[email]")
        for text in texts
    ]


def test_handles_empty_table_and_entity_in_every_document(spark):
    assert find_personal_data(documents(spark, [])).count() == 0
    actual = find_personal_data(
        documents(spark, ["to a@b.c", "to a@b.c too"])
    ).collect()
    assert sorted(row.text for row in actual) == ["to [email]", "to [email] too"]
