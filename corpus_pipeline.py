"""Five-stage pipeline that converts raw documents into packed training sequences.

    spark-submit --py-files tallyvane.zip corpus_pipeline.py INPUT_DIR OUTPUT_DIR

Each stage takes the Spark session, the previous stage's output and the input directory. All but the
last return only the columns of the documents table. Every stage processes texts of any length
without truncation, and returns an empty DataFrame for empty input.
"""

import argparse
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, when

from tallyvane.llm.classifiers import fit_language_model, predict_languages
from tallyvane.llm.near_duplicates import drop_similar_texts
from tallyvane.llm.packing import pack_texts
from tallyvane.llm.personal_data import find_mentions, learn_patterns, redact
from tallyvane.llm.sampling import plan_mix, materialise_mix
from tallyvane.sources.storage import list_committed_dirs, new_work_dir

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no letters or cannot be confidently classified as a corpus language.

    Null and empty texts are dropped, as are texts where two languages tie. A null ``lang`` only
    excludes the row from training. Duplicate rows are either all kept or all dropped.
    """
    predictions_df = predict_languages(docs, fit_language_model(docs))
    return predictions_df.filter(~col("rejected")).select(*DOCUMENT_COLUMNS)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null ids sort last, ties on id are broken by text hash, and identical rows collapse to one.
    Null and empty texts are treated as duplicates of each other.
    """
    return drop_similar_texts(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=2
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders, leaving documents without PII unchanged.

    Keeps all rows, even duplicates and null or empty texts. Overlapping spans share a placeholder.
    """
    mentions = find_mentions(docs)
    patterns = learn_patterns(docs, mentions=mentions)
    redacted_df = redact(
        docs.withColumn("original", col("text")), patterns, mentions=mentions
    )
    is_redacted = col("text") != col("original")
    n_chars = when(is_redacted, length("text")).otherwise(col("n_chars"))
    return redacted_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the sources with weights 5, 2 and 1, assigned round-robin.

    A document appears up to three times and keeps its id. Texts without words, including null and
    empty ones, are dropped. Null is treated as its own source, duplicate rows count as separate
    documents, and a tie for a block goes to the source that sorts first.
    """
    plan = plan_mix(
        docs.select(*DOCUMENT_COLUMNS), (5, 2, 1), budget_share=1.0, max_repeats=3
    )
    return materialise_mix(plan).select(*DOCUMENT_COLUMNS)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, and pack the pieces into 1,024-token sequences.

    A null or empty text yields only the EOS token. Pieces of equal length are ordered by id.
    """
    tokenizer_path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    pieces_df = pack_texts(docs, tokenizer_path, capacity=1_024, end_id=2)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("pii_redaction", redact_personal_data),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage is written as Parquet under ``output_dir`` (by default a new directory on shared
    storage) and read back. Stages already committed there are skipped, so an interrupted run
    resumes at the first incomplete stage. New input therefore requires a new output directory.
    """
    output_dir = output_dir or new_work_dir(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    resuming = True
    for name, stage in STAGES:
        stage_dir = f"{output_dir}/{name}"
        resuming = resuming and bool(list_committed_dirs(spark, stage_dir))
        if not resuming:
            stage(spark, docs, sf_dir).write.mode("overwrite").parquet(stage_dir)
        docs = spark.read.parquet(stage_dir)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument("input_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="folder to write each stage's table under")
    arguments = parser.parse_args()
    session = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(session, arguments.input_dir, arguments.output_dir)
