"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the source that holds the
auxiliary tables. All stages except the last preserve the input columns, regardless of their names.
Every stage processes text of any length without truncation and returns no rows for empty input.
"""

import argparse
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.llm.decontamination import find_overlaps
from runtally.llm.documents import exclude_doc_ids
from runtally.llm.line_dedup import drop_repeated_lines
from runtally.llm.near_dedup import drop_near_duplicates
from runtally.llm.queries import (
    TOXICITY_THRESHOLD,
    build_packing_manifest,
    train_toxicity_model,
)
from runtally.session import build_session
from runtally.sources.tables import read_table
from runtally.workspace import output_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the source's ``labels`` table.

    Each row is scored only on its full text, so duplicate rows get the same result and null ids
    have no effect. Null text is scored as an empty string, which is non-toxic. All rows are kept
    if no document is labelled toxic. Extra columns are preserved regardless of their names.
    """
    return docs.filter(
        train_toxicity_model(spark, sf_dir, docs).score(F.col("text"))
        < TOXICITY_THRESHOLD
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates of earlier lines, and update ``n_chars``.

    Documents that become blank are dropped, so only one copy of a non-blank duplicate row remains.
    Documents that were already null or blank are kept. Null ids sort last. Lines may have any
    length, and extra columns are preserved regardless of their names.
    """
    removed_count_col = f"removed_{uuid.uuid4().hex}"
    cleaned_df = drop_repeated_lines(docs, count_as=removed_count_col)
    is_changed = F.col(removed_count_col) > 0
    cleaned_df = cleaned_df.filter(~is_changed | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        n_chars = F.when(is_changed, F.length("text")).otherwise(F.col("n_chars"))
        cleaned_df = cleaned_df.withColumn("n_chars", n_chars)
    return cleaned_df.drop(removed_count_col)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each near-duplicate group.

    Null and empty texts form one group. Rows that share an id, including duplicate rows, are kept
    or dropped together, and rows with a null id are always kept. Texts are compared without
    truncation, and extra columns are preserved regardless of their names.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(
    spark: SparkSession, docs: DataFrame, sf_dir: str, min_words: int = 1
) -> DataFrame:
    """Drop documents that overlap an item in the source's ``benchmark`` by at least ``min_words`` words.

    Increase ``min_words`` if the benchmark has short, common items such as "yes". Null and empty
    texts are kept. Rows that share an id, including duplicate rows and null ids, are dropped
    together. Texts are searched without truncation, and extra columns are preserved regardless of
    their names.
    """
    overlaps_df = find_overlaps(
        docs, read_table(spark, sf_dir, "benchmark"), every_item=False
    )
    return exclude_doc_ids(docs, overlaps_df.filter(F.col("window_words") >= min_words))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack the documents, returning one row per document chunk.

    Long texts are split into multiple chunks, and null text is treated as an empty document. Every
    row is packed, including duplicates and rows with a null id. Extra columns are never read.
    """
    return build_packing_manifest(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the source's ``documents`` table and return the final stage's output.

    Each stage's result is written as Parquet under ``output`` (a new shared directory by default)
    and read back by the next stage. All stages accept empty input.
    """
    output_dir = output_folder(spark, output, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with scratch_scope(spark):
            result_df = stage(spark, docs, sf_dir)
            result_df.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "--source",
        required=True,
        help="folder of Parquet tables, or catalog:<database>",
    )
    parser.add_argument(
        "--output", required=True, help="new folder for each stage's table"
    )
    args = parser.parse_args()
    run(build_session("corpus_pipeline"), args.source, args.output)
