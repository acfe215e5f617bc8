"""Finding benchmark items. The questions are made up for the test."""

import pytest

from skywx.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    flag_contamination,
)
from skywx.llm.queries import benchmark_contamination
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    create_df,
    generate_text,
    with_clashing_columns,
)

QUESTION_TEMPLATE = (
    "{0} walks {4} {5} to the market and buys {6} apples for {1}. {2} then gives half of them away, "
    "so how many can {3} still expect to get?"
)
TEMPLATED_ITEM = QUESTION_TEMPLATE.format(
    "Alice", "Bob", "Alice", "Bob", 3, "miles", 12
)
PLAIN_ITEM = generate_text(1, 30)
RACE_QUESTION = (
    "Alice runs 3 km in 20 minutes. Bob runs 5 km in 30 minutes. Who is faster?"
)
PRICE_QUESTION = "Ann pays 2 euros for 3 kg. Ben pays 4 euros for 5 kg. Cy pays 6 euros for 7 kg. Who saves most?"


def make_number_sequence(start, stop):
    return " ".join(map(str, range(start, stop)))


BENCHMARK_ITEMS = [
    (1, TEMPLATED_ITEM),
    (1, TEMPLATED_ITEM),
    (2, PLAIN_ITEM),
    (3, PLAIN_ITEM),
    (4, "which river flows through the old town"),
    (5, "11 12 13 14 15 16 17 18 19 20 21 22 23 24"),
    (6, "twice the same"),
    (7, None),
    (8, ""),
    (None, generate_text(2, 20)),
    (9, RACE_QUESTION),
    (10, PRICE_QUESTION),
    (11, f"What is the mean of {make_number_sequence(100, 108)}?"),
    (
        12,
        f"sales {make_number_sequence(200, 207)} costs {make_number_sequence(207, 214)}",
    ),
]
CASES = {
    "as it is": (
        f"{generate_text(3, 10)} {TEMPLATED_ITEM} {generate_text(4, 10)}",
        (1, False),
    ),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Chen", "Dara", "Chen", "Dara", "1,200.5", "km", "forty"
        ),
        (1, True),
    ),
    "upper case": (TEMPLATED_ITEM.upper().replace(" ", "!!\n"), (1, False)),
    "lower case": (TEMPLATED_ITEM.lower(), (1, False)),
    "names mixed up": (
        QUESTION_TEMPLATE.format("Chen", "Dara", "Eli", "Fay", 4, "km", 10),
        None,
    ),
    "names merged": (
        QUESTION_TEMPLATE.format("Chen", "Chen", "Chen", "Chen", 4, "km", 4),
        None,
    ),
    "thirteen words": (" ".join(PLAIN_ITEM.split()[5:18]), (2, False)),
    "twelve words": (" ".join(PLAIN_ITEM.split()[5:17]), None),
    "interrupted": (
        " ".join(
            [*PLAIN_ITEM.split()[:9], "inserted words", *PLAIN_ITEM.split()[9:18]]
        ),
        (2, False),
    ),
    "at the end of a long text": (f"{LONG_TEXT} {PLAIN_ITEM}", (2, False)),
    "thousands of times": (" ".join([PLAIN_ITEM] * 5000), (2, False)),
    "a short item": ("so, which river flows through the old town?", (4, False)),
    "the same figures": (BENCHMARK_ITEMS[5][1], (5, False)),
    "other figures": (" ".join(map(str, range(50, 90))), None),
    "an item without an id": (generate_text(2, 20), (None, False)),
    "dense in values": (
        "Chen runs 4 miles in 25 minutes. Dara runs 7 miles in 50 minutes. Who is faster?",
        (9, True),
    ),
    "dense and mixed up": (
        "Chen runs 4 miles in 4 hours. Chen runs 4 feet in 4 days. Who is faster?",
        None,
    ),
    "dense in title case": (RACE_QUESTION.title(), (9, False)),
    "sentences of one pattern": (PRICE_QUESTION, (10, False)),
    "a question about other figures": (
        f"What is the mean of {make_number_sequence(300, 308)}?",
        (11, True),
    ),
    "other figures with the same labels": (
        f"sales {make_number_sequence(400, 407)} costs {make_number_sequence(407, 414)}",
        None,
    ),
    "labelled figures with another end": (
        f"sales {make_number_sequence(200, 207)} costs {make_number_sequence(207, 213)} 999",
        (12, False),
    ),
}
ROWS = [
    *EDGE_CASE_ROWS,
    *[(doc_id, text) for doc_id, (text, _) in enumerate(CASES.values())],
]


@pytest.fixture(scope="module")
def benchmark(spark):
    return with_clashing_columns(
        create_df(spark, BENCHMARK_ITEMS, item_id="int64", text="string")
    )


@pytest.fixture(scope="module")
def flags(spark, benchmark):
    return flag_contamination(documents(spark, ROWS), benchmark).collect()


@pytest.mark.parametrize("case", CASES)
def test_flags_item_variants_without_false_positives(flags, case):
    (row,) = [row for row in flags if row.doc_id == list(CASES).index(case)]
    assert ((row.item_id, row.reparameterised) if row.contaminated else None) == CASES[
        case
    ][1]


def test_reports_match_span_and_counts_identical_items(flags):
    flags_by_id = {row.doc_id: row for row in flags}
    assert flags_by_id[0][2:8] == (1, 1, 29, 1.0, 10, 39)
    assert flags_by_id[list(CASES).index("thirteen words")].n_items == 2


def test_edge_case_rows_are_returned_unflagged(flags):
    edge_case_results = [
        row for row in flags if row.doc_id is None or row.doc_id > 9000
    ]
    assert [(row.contaminated, row.n_items) for row in edge_case_results] == [
        (False, 0)
    ] * len(EDGE_CASE_ROWS)


def test_drop_contaminated_preserves_clean_rows_and_schema(spark, benchmark):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (None, TEMPLATED_ITEM), (9006, TEMPLATED_ITEM)]
    )
    clean_df = drop_contaminated(docs_df, benchmark)
    assert clean_df.dtypes == docs_df.dtypes
    assert_same_rows(clean_df.select("doc_id", "text"), EDGE_CASE_ROWS)


def test_shared_preamble_does_not_cause_join_explosion(spark):
    preamble, num_items = generate_text(5, 15), 1000
    texts = [f"{preamble} {generate_text(100 + n, 15)}" for n in range(num_items)]
    items_df = create_df(spark, enumerate(texts), item_id="int64", text="string")
    pages = [
        (
            n,
            f"{generate_text(2000 + n, n % 9)} {preamble} {generate_text(4000 + n, 5, 'vwxyz')}",
        )
        for n in range(num_items)
    ]
    docs_df = documents(spark, [*pages, (num_items, texts[77])])

    quotes_df, matches_df = find_contamination(docs_df, items_df)
    assert (quotes_df.count(), matches_df.count()) == (num_items + 1, 2 * num_items)
    flagged_df = flag_contamination(docs_df, items_df).select(
        "doc_id", "n_items", "item_id", "first_word", "end_word"
    )
    assert_same_rows(
        flagged_df,
        [
            *[(n, num_items, 0, n % 9, n % 9 + 15) for n in range(num_items)],
            (num_items, num_items, 77, 0, 30),
        ],
    )


def test_empty_benchmark_drops_no_documents(spark, benchmark):
    assert (
        drop_contaminated(
            documents(spark, [(1, TEMPLATED_ITEM)]), benchmark.limit(0)
        ).count()
        == 1
    )


def test_query_flags_documents_containing_benchmark_items(spark, training_dir):
    items = [
        text
        for (text,) in to_tuples(
            spark.read.parquet(f"{training_dir}/benchmark.parquet").select("text")
        )
    ]
    docs = to_tuples(
        spark.read.parquet(f"{training_dir}/documents.parquet").select("doc_id", "text")
    )
    expected = [(doc_id, any(item in text for item in items)) for doc_id, text in docs]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_same_rows(
        benchmark_contamination(spark, training_dir).select("doc_id", "contaminated"),
        expected,
    )
