"""Tests for exact deduplication against a reference implementation that groups by full text."""

import re
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from skywx.llm.documents import document_key, select_distinct_documents
from skywx.llm.exact_dedup import (
    MAX_CHUNK_BYTES,
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from skywx.session import configured
from skywx.sources.workspace import materialize
from tests.comparison import assert_same_rows, get_physical_plan, to_tuples
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, documents, generate_text

ROWS = [
    *EDGE_CASE_ROWS,
    (1, "a b"),
    (2, "a\x0b\x0c\r b"),
    (3, "a\n\n\n\nb"),
    (4, "a\u00a0b"),
    (5, "A b"),
    (6, LONG_TEXT.replace(" ", "  ", 1)),
    (7, LONG_TEXT[:-1] + "!"),
    (8, "a text without an id"),
    (9, "x" * MAX_CHUNK_BYTES * 2),
    (10, "x" * MAX_CHUNK_BYTES * 3),
    *[(100 + n, "a hot text") for n in range(60)],
    *[(200 + n, generate_text(n, 5)) for n in range(20)],
]


def reference_exact_dedup(rows):
    def remove_whitespace(text):
        return re.sub(r"[\x20\x09-\x0D]", "", text or "")

    for doc_id, text in rows:
        group = [
            row for row in rows if remove_whitespace(row[1]) == remove_whitespace(text)
        ]
        keep_id, _ = min(
            group, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0])
        )
        yield doc_id, keep_id, len(group), doc_id == keep_id, sha256(
            remove_whitespace(text).encode()
        ).hexdigest()


@pytest.mark.parametrize("fingerprint_bits", [64, 1])
def test_duplicate_groups_match_reference_despite_fingerprint_collisions(
    spark, fingerprint_bits
):
    result_df = find_exact_duplicates(documents(spark, ROWS), fingerprint_bits)
    assert_same_rows(result_df.drop("document"), reference_exact_dedup(ROWS))


@pytest.mark.parametrize(
    "letters",
    ["abcdefghiklmnoprstu", "абвгдежзиклмнопрст", "的一是不了人我在有他这中大来上"],
)
def test_chunking_is_lossless_and_stable_under_insertion(spark, letters):
    text = generate_text(1, 20_000, letters)
    docs_df = documents(spark, [(1, text), (2, "inserted" + text)])
    (_, original_chunks), (_, shifted_chunks) = sorted(
        to_tuples(docs_df.select("doc_id", content_defined_chunks(F.col("text"))))
    )
    assert "".join(original_chunks).encode("latin-1") == text.encode()
    assert max(map(len, original_chunks)) <= MAX_CHUNK_BYTES
    assert len(set(original_chunks) & set(shifted_chunks)) > 0.8 * len(original_chunks)


def test_drop_exact_duplicates_keeps_one_row_per_text_and_preserves_schema(spark):
    docs_df = documents(spark, ROWS)
    deduplicated_df = drop_exact_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = {
        row
        for row, reference_row in zip(ROWS, reference_exact_dedup(ROWS))
        if reference_row[3]
    }
    assert_same_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_select_distinct_documents_shuffles_texts_once(spark, small_dir):
    docs_df = spark.read.parquet(f"{small_dir}/documents.parquet")
    keys_df = materialize(docs_df.select(document_key()))
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert (
            get_physical_plan(select_distinct_documents(docs_df, keys_df)).count(
                "Exchange"
            )
            == 2
        )
