"""Tests for the predefined corpus queries and the pipeline, using the sample tables and edge-case rows."""

import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from clickloom.llm import queries
from clickloom.llm.sql import NEAR_DUPLICATE_GROUPS
from clickloom.llm.tokenizer import read_tokenizer
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, SCHEMA, documents, records
from tests.support import assert_same_table, run_sql, running

NATIVE_QUERIES = (
    queries.quality_rule_report,
    queries.secret_report,
    queries.personal_data_report,
)
OTHER_QUERIES = (
    queries.near_duplicate_groups,
    queries.quality_scores,
    queries.token_file_index,
    queries.page_texts,
)


def column(path: str, column_name: str) -> dict:
    table = pq.read_table(path)
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


@pytest.fixture(scope="module")
def result(spark, sample_dir):
    with running(spark, OTHER_QUERIES + NATIVE_QUERIES, sample_dir) as futures:
        yield lambda query: futures[query].result()


@pytest.fixture(scope="module")
def texts(sample_dir) -> dict[int, str]:
    return column(f"{sample_dir}/documents.parquet", "text")


@pytest.fixture(scope="module")
def labels(sample_dir) -> dict[int, int]:
    return column(f"{sample_dir}/labels.parquet", "quality")


def test_near_duplicate_groups_match_reference_sql(result, sample_dir):
    assert_same_table(
        result(queries.near_duplicate_groups),
        run_sql(NEAR_DUPLICATE_GROUPS, sample_dir),
    )


def test_quality_predictions_are_accurate_on_held_out_documents(result, labels):
    rows = result(queries.quality_scores).to_pylist()
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        for row in rows
    )
    correct = [
        row["predicted"] == labels[row["doc_id"]]
        for row in rows
        if row["held_out"] and row["doc_id"] in labels
    ]
    assert len(correct) > 50 and np.mean(correct) >= 0.97


def test_token_index_matches_encoded_texts(result, texts):
    tokenizer = Tokenizer.from_str(read_tokenizer())
    offset = 0
    for doc_id, row in zip(
        sorted(texts),
        result(queries.token_file_index).sort_by("start").to_pylist(),
        strict=True,
    ):
        ids = np.array(
            [*tokenizer.encode(texts[doc_id], add_special_tokens=False).ids, 2], "<u4"
        )
        assert tuple(row.values()) == (doc_id, offset, len(ids), zlib.crc32(ids))
        offset += len(ids)


def test_every_page_has_text_without_markup(result, sample_dir):
    page_texts = result(queries.page_texts)["text"].to_pylist()
    assert len(page_texts) == len(column(f"{sample_dir}/pages.parquet", "html"))
    assert all(text and "</" not in text and "&amp;" not in text for text in page_texts)


def test_quality_rule_report_matches_brute_force_counts_and_labels(
    result, texts, labels
):
    rows = result(queries.quality_rule_report).to_pylist()
    assert all(
        brute_force.compute_rule_counts(texts[row["doc_id"]]).items() <= row.items()
        for row in rows
    )
    eval_rows = [
        row for row in rows if row["doc_id"] in labels and not row["base_failed"]
    ]
    assert (
        len(rows) == len(texts)
        and np.mean([row["kept"] == labels[row["doc_id"]] for row in eval_rows]) >= 0.98
    )


@pytest.mark.parametrize(
    ("query", "scan"),
    [
        (queries.secret_report, brute_force.base_secrets),
        (queries.personal_data_report, brute_force.certain_personal_data),
    ],
)
def test_span_report_counts_and_hashes_match_brute_force(result, texts, query, scan):
    assert result(query).num_rows == len(texts)
    for row in result(query).to_pylist():
        base_spans = scan(texts[row["doc_id"]])
        assert (
            row["base_sha256"]
            == sha256(brute_force.format_spans(base_spans).encode()).hexdigest()
        )
        counts = Counter(
            {
                name.removeprefix("n_"): n
                for name, n in row.items()
                if name.startswith("n_")
            }
        )
        assert counts == Counter(kind for kind, *_ in base_spans)
        assert all(
            brute_force.format_spans([span]) in row["spans"].split(",")
            for span in base_spans
        )


@pytest.mark.parametrize("query", NATIVE_QUERIES, ids=lambda query: query.__name__)
def test_native_query_plans_have_no_python_udfs_or_hash_shuffles(
    spark, sample_dir, capsys, query
):
    query(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Python", "Arrow", "Pandas", "hashpartitioning")
    )
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_each_pipeline_stage_produces_expected_output(
    spark, sample_dir, tmp_path, labels
):
    packed_rows = records(corpus_pipeline.run(spark, sample_dir, str(tmp_path)))
    filtered, deduplicated, redacted, mixed = (
        column(f"{tmp_path}/{name}", "text") for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert (
        np.mean([(doc_id in filtered) == label for doc_id, label in labels.items()])
        >= 0.98
    )
    assert (
        deduplicated
        == {
            doc_id: filtered[doc_id]
            for doc_id in brute_force.components(filtered, 80).values()
        }
        != filtered
    )
    assert redacted.keys() == deduplicated.keys() and not any(
        map(brute_force.certain_personal_data, redacted.values())
    )
    assert all(
        redacted[doc_id] == text
        for doc_id, text in deduplicated.items()
        if not any(map(str.isdigit, text))
    )
    assert mixed.items() < redacted.items()
    copy_counts = Counter(
        pq.read_table(tmp_path / "source_mixing")["doc_id"].to_pylist()
    )
    assert (
        Counter(row["doc_id"] for row in packed_rows if row["token_start"] == 0)
        == copy_counts
    )
    assert len({(row["sequence_id"], row["doc_id"]) for row in packed_rows}) == len(
        packed_rows
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES[:-1]).values())
def test_stages_handle_edge_case_rows_and_preserve_schema(
    spark, sample_dir, stage, rows
):
    output = stage(spark, documents(spark, rows), sample_dir).toArrow()
    assert (output.schema.names, output.schema.types) == (SCHEMA.names, SCHEMA.types)
    assert {
        (row["doc_id"], row["text"], row["source"]) for row in output.to_pylist()
    } <= set(rows)
    assert bool(output.num_rows) == bool(rows)
