"""Predefined queries that apply each corpus operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm import personal_kinds, secret_scan
from clickloom.llm.html_text import extract_text
from clickloom.llm.mixing import mix_sources
from clickloom.llm.near_duplicates import NearDuplicates
from clickloom.llm.packing import count_document_tokens, pack_documents
from clickloom.llm.personal_data import find_personal_data
from clickloom.llm.quality_model import QualityModel, train_quality_model
from clickloom.llm.quality_rules import apply_quality_rules
from clickloom.llm.spans import count_kind, format_spans
from clickloom.llm.tables import read_corpus_table
from clickloom.llm.token_files import read_token_documents, write_token_files
from clickloom.storage.scratch import new_scratch_path

QUALITY_THRESHOLD = 0.7


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the documents in random order, weighting each source by the square root of its size."""
    return mix_sources(_read_documents(spark, data_dir))


def token_file_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset, token count and checksum."""
    path = output or new_scratch_path(spark, "tokens")
    write_token_files(_read_documents(spark, data_dir), path)
    return read_token_documents(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to every document. ``base_failed`` flags those that are too short or repetitive."""
    base_failed = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )
    return apply_quality_rules(_read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        base_failed.alias("base_failed"),
        (~base_failed & F.col("kept")).alias("kept"),
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs with a shingle similarity of at least 0.85."""
    return NearDuplicates(threshold=0.85).components(_read_documents(spark, data_dir))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text from every web page."""
    return extract_text(read_corpus_table(spark, data_dir, "pages"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document and flag the 25% whose labels were held out from training."""
    docs = _read_documents(spark, data_dir)
    scored = quality_model(spark, docs, data_dir).score(docs)
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def quality_model(spark: SparkSession, docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the line-level quality model on ``docs`` with the labels in ``data_dir``, excluding the holdout set."""
    return train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets in each document, with counts and a digest of the matches from the three base rules."""
    kinds = [rule.kind for rule in secret_scan.BASE_RULES]
    annotated_docs = secret_scan.find_secrets(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return _span_report(
        annotated_docs, F.filter("spans", lambda span: span["kind"].isin(kinds)), kinds
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, each with no duplicate texts and at most two chunks per source."""
    return pack_documents(count_document_tokens(_read_documents(spark, data_dir)))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII in each document, with counts and a digest of the spans confirmed by a validator."""
    kinds = [
        entity_type.name
        for entity_type in personal_kinds.ENTITY_TYPES
        if entity_type.validator
    ]
    annotated_docs = find_personal_data(_read_documents(spark, data_dir))
    return _span_report(
        annotated_docs, F.filter("spans", lambda span: span["certain"]), kinds
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _span_report(
    annotated_docs: DataFrame, base_spans: Column, kinds: list[str]
) -> DataFrame:
    return annotated_docs.select(
        "doc_id",
        *(count_kind(base_spans, kind).alias(f"n_{kind}") for kind in kinds),
        F.sha2(format_spans(base_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )
