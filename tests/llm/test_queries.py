"""End-to-end tests for the corpus queries and pipeline."""

import re
import zlib

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from skywx.llm import queries
from skywx.llm.documents import read_corpus_table
from skywx.llm.statements import EXACT_DUPLICATES, URL_VERDICTS
from skywx.sources.tables import table_path
from skywx.sources.workspace import materialize
from tests.comparison import (
    assert_same_rows,
    assert_same_table,
    get_broadcast_columns,
    executed_plans,
    to_tuples,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)

TABLES = ("documents", "labels", "benchmark", "pages")
SCORE_COLUMNS = "doc_id:bigint,held_out:boolean,score:double,predicted:int"
LEADING_COLUMNS = {
    queries.benchmark_contamination: "doc_id:bigint,contaminated:boolean",
    queries.document_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.secret_findings: (
        "doc_id:bigint,n_assign:bigint,n_access:bigint,n_hex:bigint,base_sha256:string,spans:string"
    ),
    queries.packed_sequences: "doc_id:bigint,piece:int,start:bigint,length:bigint,ids_crc32:bigint,sequence_id:bigint",
    queries.url_verdicts: "page_id:bigint,host:string,path:string,rule:string,verdict:string",
    queries.document_licenses: "doc_id:bigint,license:string,category:string",
    queries.exact_duplicates: "doc_id:bigint,keep_id:bigint,group_size:bigint,kept:boolean,text_sha256:string",
    queries.toxicity_scores: SCORE_COLUMNS,
    queries.near_duplicates: "doc_id:bigint,n_shingles:bigint,component_id:bigint,kept:boolean",
    queries.quality_scores: SCORE_COLUMNS,
    corpus_pipeline.run: "doc_id:bigint,piece:int",
}


@pytest.fixture(scope="module")
def empty_dir(spark, small_dir, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name in TABLES:
        read_corpus_table(spark, small_dir, name).limit(0).write.parquet(
            table_path(data_dir, name)
        )
    return data_dir


@pytest.mark.parametrize("query", LEADING_COLUMNS, ids=lambda query: query.__name__)
def test_empty_input_returns_empty_result_with_expected_schema(spark, empty_dir, query):
    result = query(spark, empty_dir)
    assert result.schema.simpleString().startswith(f"struct<{LEADING_COLUMNS[query]}")
    assert result.collect() == []


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.exact_duplicates, EXACT_DUPLICATES),
        (queries.url_verdicts, URL_VERDICTS),
    ],
    ids=["exact_duplicates", "url_verdicts"],
)
def test_query_matches_reference_sql(spark, training_dir, query, statement):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(training_dir, name)}')"
            )
        assert_same_table(
            query(spark, training_dir), pa.table(connection.sql(statement))
        )


@pytest.mark.parametrize(
    ("query", "runs_python"),
    [
        (queries.benchmark_contamination, False),
        (queries.url_verdicts, False),
        (queries.document_licenses, False),
        (queries.exact_duplicates, False),
        (queries.secret_findings, True),
    ],
)
def test_plans_use_python_only_where_expected_and_avoid_cross_joins(
    spark, small_dir, query, runs_python
):
    with executed_plans(spark) as plans:
        query(spark, small_dir).collect()
    assert (
        bool(re.search("EvalPython|InArrow|InPandas|RDD", "".join(plans)))
        == runs_python
    )
    assert not re.findall("CartesianProduct|NestedLoopJoin", "".join(plans))


@pytest.mark.parametrize(
    ("query", "table", "column", "held_out"),
    [
        (queries.document_languages, "documents", "lang", "% 4 = 2"),
        (queries.toxicity_scores, "labels", "toxic", "% 5 = 0"),
        (queries.quality_scores, "labels", "quality", "% 5 = 0"),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, small_dir, tmp_path, query, table, column, held_out
):
    for name in ("documents", "labels"):
        df = read_corpus_table(spark, small_dir, name)
        if name == table:
            wrong_label = F.lit("xx") if column == "lang" else 1 - F.col(column)
            is_held_out = F.expr(f"crc32(string(doc_id)) {held_out}")
            df = df.withColumn(
                column, F.when(is_held_out, wrong_label).otherwise(df[column])
            )
        df.write.parquet(table_path(str(tmp_path), name))
    assert_same_rows(query(spark, str(tmp_path)), to_tuples(query(spark, small_dir)))


def test_pipeline_drops_one_injected_document_per_filter_and_packs_the_rest(
    spark, training_dir
):
    source_docs, labels = (
        read_corpus_table(spark, training_dir, name) for name in ("documents", "labels")
    )
    high_quality_docs = source_docs.join(labels, "doc_id").where(
        "quality = 1 AND n_chars > 2000"
    )
    text_a, text_b = (
        " ".join(row.text.split()[::-1])
        for row in high_quality_docs.sort("doc_id").take(2)
    )
    benchmark_text = read_corpus_table(spark, training_dir, "benchmark").first().text
    # Synthetic cases built from two clean texts: low quality, exact and near duplicates, and benchmark contamination.
    injected_texts = [
        text_a.upper().replace(" ", "!! "),
        text_a.replace(" ", "\n", 1),
        f"{text_a} more",
        f"{text_b} {benchmark_text}",
    ]
    injected_docs = documents(
        spark, [(8000, text_a), *enumerate(injected_texts, 8001), *EDGE_CASE_ROWS]
    )
    docs = with_clashing_columns(source_docs).unionByName(
        injected_docs, allowMissingColumns=True
    )

    expected_ids = [8000, 8001, 8002, 8003, 8004]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_docs = materialize(stage(spark, docs, training_dir))
        del expected_ids[1]
        assert filtered_docs.dtypes == docs.dtypes
        assert (
            sorted(
                row.doc_id
                for row in filtered_docs.where("doc_id BETWEEN 8000 AND 8999").collect()
            )
            == expected_ids
        )
        docs = filtered_docs

    packed_df = corpus_pipeline.STAGES[-1][1](spark, docs, training_dir)
    assert docs.count() > 0.7 * source_docs.count()
    assert_same_rows(
        packed_df.where("piece = 0").select("doc_id"), to_tuples(docs.select("doc_id"))
    )


def test_near_deduplication_does_not_broadcast_corpus_sized_data(spark, small_dir):
    docs = documents(
        spark,
        [
            (1, generate_text(1, 60)),
            (2, generate_text(1, 59)),
            (3, generate_text(2, 60)),
        ],
    )
    with executed_plans(spark) as plans:
        deduplicated_docs = corpus_pipeline.keep_one_of_similar_texts(
            spark, docs, small_dir
        )
        assert_same_rows(deduplicated_docs.select("doc_id"), [(1,), (3,)])
    assert get_broadcast_columns(plans) == {"word", "bits"}


def test_checksum_covers_token_ids_and_eos_token(spark, small_dir):
    (packed_row,) = corpus_pipeline.pack(
        spark, documents(spark, [(1, "Hello world")]), small_dir
    ).collect()
    token_bytes = b"".join(
        token_id.to_bytes(4, "little") for token_id in (15496, 995, 2)
    )
    assert tuple(packed_row) == (1, 0, 0, 3, zlib.crc32(token_bytes), 0, 0, token_bytes)
