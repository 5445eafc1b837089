"""Tests for detecting verbatim and re-parameterised benchmark questions, using synthetic data."""

import pyarrow as pa
import pytest

from depotcast.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    slot_consistency,
    unsearched_items,
)
from depotcast.llm.templates import LITERAL, NAME, NUMBER, UNIT, tokenize
from tests.llm.corpora import TextGenerator, documents, table, to_sorted_tuples

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION_TEMPLATE = (
    "{0} walks {2} to the market and buys {3} pears for {1}. On the way home {0} eats {4} of the "
    "pears. How many pears are left for {1} in the end?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Mara", "Tobin", "3 miles", 12, 2)
SHORT_QUESTION = "Which river flows through the capital?"
CASES = {
    "verbatim": (f"Some notes.\n{ORIGINAL_QUESTION} More notes.", True, 0),
    "capitals": (ORIGINAL_QUESTION.upper().replace(" ", "!!\n"), True, 0),
    "curly quotes": (ORIGINAL_QUESTION.replace("market", "“market”—"), True, 0),
    "other values": (
        QUESTION_TEMPLATE.format("Élise", "Ravi", "1.5 km", "forty", "1,000"),
        True,
        8,
    ),
    "lower case, other numbers": (
        QUESTION_TEMPLATE.format("mara", "tobin", "9 miles", 7, 2),
        True,
        2,
    ),
    "one word more": (ORIGINAL_QUESTION.replace("home", "back home"), True, 0),
    "long excerpt": (" ".join(ORIGINAL_QUESTION.split()[4:19]), True, 0),
    "short item": (f"Quiz: {SHORT_QUESTION} Answer below.", True, 0),
    "slots filled inconsistently": (
        QUESTION_TEMPLATE.format("Ann", "Ben", "4 km", 4, 4).replace(
            "home Ann", "home Cem"
        ),
        False,
        0,
    ),
    "common phrase": (
        "I wonder how many pears are left for the pie in the end.",
        False,
        0,
    ),
    "only numbers": (" ".join(map(str, range(50))), False, 0),
    "null": (None, False, 0),
    "empty": ("", False, 0),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    numbers = " ".join(map(str, range(100, 130)))
    rows = [
        (7, ORIGINAL_QUESTION),
        (9, ORIGINAL_QUESTION),
        (8, SHORT_QUESTION),
        (1, None),
        (2, "the end"),
        (3, numbers),
    ]
    return table(spark, rows, BENCHMARK_SCHEMA)


@pytest.fixture(scope="module")
def verdicts(spark, benchmark):
    result_df = find_contamination(
        documents(spark, [case[0] for case in CASES.values()]), benchmark
    )
    return dict(zip(CASES, result_df.orderBy("doc_id").collect(), strict=True))


@pytest.mark.parametrize("case", CASES)
def test_contamination_flag_and_changed_slot_count(verdicts, case):
    assert (verdicts[case].contaminated, verdicts[case].changed_slots) == CASES[case][
        1:
    ]


def test_reports_item_with_highest_coverage(verdicts):
    assert verdicts["other values"][2:5] == (7, 1.0, len(ORIGINAL_QUESTION.split()))
    assert verdicts["short item"].item_id == 8
    assert verdicts["null"][2:] == (None, 0.0, 0, 0)


@pytest.mark.parametrize("ids", [(1, 2), (None, None)])
def test_items_sharing_a_template_are_scored_separately(spark, ids):
    format_question = "A shop sells {} pens for {} dollars each. How much does the shop earn from {}?".format
    benchmark_df = table(
        spark,
        list(zip(ids, [format_question(4, 4, "Mara"), format_question(6, 9, "Mara")])),
        BENCHMARK_SCHEMA,
    )
    texts = [
        format_question(7, 5, "Ravi"),
        format_question(7, 7, "Ravi"),
        format_question(6, 9, "Mara"),
    ]
    actual = (
        find_contamination(documents(spark, texts), benchmark_df)
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:] for row in actual] == [
        (True, ids[1], 1.0, 17, 3),
        (True, ids[0], 1.0, 17, 3),
        (True, ids[1], 1.0, 17, 0),
    ]


def test_repeated_template_counts_at_every_position_in_item(spark):
    item, variant = (
        "Compute " + " and ".join(map(str, range(n, n + 12))) for n in (1, 50)
    )
    result_df = find_contamination(
        documents(spark, [variant]), table(spark, [(1, item)], BENCHMARK_SCHEMA)
    )
    assert result_df.first()[1:] == (True, 1, 1.0, 24, 12)


def test_detects_contamination_in_cjk_text_and_formulas(spark):
    format_question = "小明有{}个苹果，他吃了{}个。请问他还剩下几个苹果？".format
    items = [
        format_question(12, 3),
        "日本で一番高い山は何ですか。",
        "Solve 3x + 7 = 22 and 5y - 4 = 11",
    ]
    expected = {
        f"今天的练习{format_question(12, 3)}答案如下": 0,
        format_question(40, 7).replace("，", ", "): 0,
        "問題日本で一番高い山は何ですか答え": 1,
        "Solve 2x+9=15 and 6y-1=17": 2,
        "solve 3x 7 22 and 5y 4 11": 2,
        "Solve 2x * 9 < 15 and 6y / 1 > 17": None,
        "Solve 1, 2, 3 and 4, 5, 6": None,
        "小明今天没有去学校，他在家里看书。": None,
    }
    benchmark_df = table(spark, list(enumerate(items)), BENCHMARK_SCHEMA)
    result_df = find_contamination(
        documents(spark, list(expected)), benchmark_df
    ).orderBy("doc_id")
    assert [row[1:4] for row in result_df.collect()] == [
        (False, None, 0.0) if item_id is None else (True, item_id, 1.0)
        for item_id in expected.values()
    ]


def test_reports_items_too_short_to_search(spark, benchmark, caplog):
    assert sorted(map(tuple, unsearched_items(benchmark).collect())) == [
        (1, None),
        (2, "the end"),
    ]
    find_contamination(documents(spark, ["the end"]), benchmark)
    assert "2 benchmark items are too short" in caplog.text


def test_tokenize_assigns_token_types():
    token_types = tokenize(
        pa.array(["The Öko van did 3.5 km, 2", "km in a second"])
    ).kinds.tolist()
    assert token_types == [
        LITERAL,
        NAME,
        LITERAL,
        LITERAL,
        NUMBER,
        UNIT,
        NUMBER,
        *[LITERAL] * 4,
    ]


@pytest.mark.parametrize(
    "expected, found, share",
    [("abc", "xyz", 1), ("aba", "xyx", 1), ("aba", "xyz", 0), ("ab", "xx", 0)],
)
def test_slot_consistency_requires_one_to_one_mapping(expected, found, share):
    assert slot_consistency(list(zip(expected, found))) == share


def test_drops_exactly_the_contaminated_documents(spark):
    generator = TextGenerator(9)
    items = [generator.prose(3) for _ in range(30)]
    item_words = items[0].split()
    clean_texts = [generator.prose(20) for _ in range(200)] + [
        " ".join(item_words[:7]),
        " ".join(item_words[7:14]),
    ]
    clean_rows = [
        *enumerate(clean_texts),
        (3, clean_texts[3]),
        (None, None),
        (900, generator.prose(20_000)),
    ]
    contaminated_rows = [
        (500 + n, f"{generator.prose(n * 50)} {item} {clean_texts[n]}")
        for n, item in enumerate(items)
    ]
    contaminated_rows += [
        contaminated_rows[1],
        (4, items[4]),
        (None, f"{items[5]} " * 40),
    ]
    benchmark_df = table(
        spark, [(None, items[0]), *list(enumerate(items))[1:]], BENCHMARK_SCHEMA
    )
    result_df = drop_contaminated(
        documents(spark, clean_rows + contaminated_rows), benchmark_df
    )
    assert to_sorted_tuples(result_df.collect()) == to_sorted_tuples(
        documents(spark, clean_rows).collect()
    )


def test_empty_tables(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).count() == 0
    for texts in ([ORIGINAL_QUESTION], [None]):
        assert (
            drop_contaminated(
                documents(spark, texts), table(spark, [], BENCHMARK_SCHEMA)
            ).count()
            == 1
        )
