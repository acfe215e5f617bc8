"""Tests for the corpus operators' CLI."""

import os

import pytest

from skywx.llm.cli import build_parser
from skywx.llm.queries import TOKENIZER_FILE
from tests.llm.corpus import create_df


@pytest.fixture
def run(spark, tmp_path):
    def run_command(*argv):
        args = build_parser().parse_args(
            [*map(str, argv), "--to", f"{tmp_path}/result"]
        )
        args.run(spark, args)
        return spark.read.parquet(f"{tmp_path}/result").collect()

    return run_command


@pytest.fixture
def rows_path(spark, tmp_path):
    # A single row that satisfies the document, page and rule schemas. The password is a dummy value.
    row = (
        1,
        "password=notarealsecret",
        1,
        "http://a.example/x",
        "block",
        "example",
        "/",
    )
    columns = ("doc_id", "text", "page_id", "url", "verdict", "host", "path")
    column_types = {
        name: "int64" if name.endswith("_id") else "string" for name in columns
    }
    create_df(spark, [row], **column_types).write.parquet(
        path := f"{tmp_path}/documents.parquet"
    )
    return path


def test_report(run, rows_path):
    assert [
        row.kept
        for row in run(
            "report", "exact_duplicates", "--data", os.path.dirname(rows_path)
        )
    ] == [True]


def test_scan_secrets(run, rows_path, tmp_path):
    (row,) = run(
        "scan-secrets",
        "--versions",
        rows_path,
        "--ledger",
        tmp_path / "ledger",
        "--path-columns",
        "path",
    )
    assert (row.path, row.findings) == ("/", [("assign", 0, 23)])


def test_judge_urls(run, rows_path):
    assert [
        row.verdict
        for row in run("judge-urls", "--pages", rows_path, "--rules", rows_path)
    ] == ["block"]


def test_pack(run, rows_path):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    (row,) = run(
        "pack", "--documents", rows_path, "--tokenizer", tokenizer_path, "--end-id", 7
    )
    assert (
        row.doc_ids == [1]
        and row.token_ids.endswith(b"\x07\0\0\0")
        and len(row.token_ids) == 4 * row.length
    )
