"""Turns raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes the session, the previous stage's output and the data directory. All but the last return the columns
of the documents table; any other input columns are ignored. All stages accept empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from clickloom.llm.mixing import mix_sources
from clickloom.llm.near_duplicates import NearDuplicates
from clickloom.llm.packing import count_document_tokens, pack_documents
from clickloom.llm.personal_data import find_personal_data
from clickloom.llm.queries import QUALITY_THRESHOLD, quality_model
from clickloom.llm.spans import redact_documents
from clickloom.llm.tables import read_corpus_table
from clickloom.storage.outputs import write_table
from clickloom.storage.scratch import create_temp_folder

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line-level quality classifier, including those with null or blank text."""
    return quality_model(spark, docs, sf_dir).keep_good(
        docs.select(*COLUMNS), QUALITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID per near-duplicate cluster (similarity threshold 0.8). Blank texts are not deduplicated."""
    return NearDuplicates().drop_copies(docs.select(*COLUMNS))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]``. All rows are preserved, and text without PII is unchanged."""
    return redact_documents(find_personal_data(docs.select(*COLUMNS)))


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Upsample or downsample each source to its target share, then shuffle. Replicated documents keep their ID."""
    return mix_sources(docs.select(*COLUMNS)).select(*COLUMNS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into sequences, with no duplicate text in a sequence. Null or empty text is one end token."""
    return pack_documents(count_document_tokens(docs))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", drop_near_duplicates),
    ("personal_data", redact_personal_data),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result as a Parquet table under ``output_dir``.

    By default, the tables are written to the shared checkpoint directory and kept for the application's lifetime.
    """
    base_dir = output_dir or create_temp_folder(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    return docs
