"""Queries that apply the operators to a source's corpus tables with production settings.

A source contains ``documents`` (``doc_id``, ``text``), ``labels`` (``doc_id``, ``quality``, ``toxic``),
``benchmark`` (``item_id``, ``text``), ``pages`` (``page_id``, ``url``, ``html``), ``url_labels``
(``url``, ``blocked``) and ``embeddings`` (``vec_id``, ``embedding``, ``label``).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.llm.decontamination import find_overlaps
from runtally.llm.embedding_dedup import link_embeddings
from runtally.llm.fill_in_middle import fill_in_middle, restore_text
from runtally.llm.license_templates import NAME_TEMPLATES
from runtally.llm.licenses import scan_licenses
from runtally.llm.line_dedup import drop_repeated_lines
from runtally.llm.near_dedup import near_duplicates
from runtally.llm.packing import MAX_STEPS, pack_pieces
from runtally.llm.product_quantization import compress_vectors
from runtally.llm.quality import fit_quality
from runtally.llm.scratch import store
from runtally.llm.token_counts import count_tokens
from runtally.llm.tokens import tokenize_into_pieces
from runtally.llm.toxicity import ToxicityModel, fit_toxicity
from runtally.llm.training import is_held_out
from runtally.llm.url_filter import Rule, fit_url_model, classify_urls
from runtally.llm.warc import assemble_captures, read_records
from runtally.llm.warc_writer import write_archives
from runtally.operators.joins import lookup_join
from runtally.sources.tables import read_table
from runtally.workspace import output_folder

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOKEN_LIMIT = 512
TOKENIZER = "byte_bpe_50k.json"

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def _read_training_labels(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "labels").filter(~is_held_out())


def _tokenizer_file(tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def _with_findings(docs: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings`` to ``docs`` on ``doc_id`` using null-safe equality.

    ``findings`` must have at most one row per id, including the null id.
    """
    findings = findings.withColumnRenamed("doc_id", "found_id")
    return docs.join(
        findings, F.col("doc_id").eqNullSafe(F.col("found_id")), "left"
    ).drop("found_id")


def _predict(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def deduplicated_lines(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text with exact and near duplicates of earlier lines removed."""
    return drop_repeated_lines(
        read_table(spark, source, "documents").select("doc_id", "text")
    )


def archived_pages(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return a summary of each page."""
    archive_dir = output_folder(spark, output, "archives")
    write_archives(read_table(spark, source, "pages"), archive_dir)
    return read_archive_pages(spark, archive_dir)


def read_archive_pages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Return one row per page in the archives under ``archive_dir``.

    A corrupt archive raises an error, so pages are never silently dropped. The page id comes from the
    metadata record. Size and digest are computed from the payload bytes that were read. Revisit
    records use the payload of the response they refer to.
    """
    page_id = F.regexp_extract(
        F.col("payload").cast("string"), r"^page-id: (-?\d+)", 1
    ).try_cast("bigint")
    records = read_records(spark, archive_dir, strict=True).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        F.when(F.col("record_type") == "metadata", page_id).alias("page_id"),
        F.when(F.col("record_type") == "response", F.octet_length("payload"))
        .cast("bigint")
        .alias("bytes"),
        F.when(F.col("record_type") == "response", F.sha1("payload")).alias("digest"),
    )
    captures = store(
        assemble_captures(records).select(
            "capture_id",
            F.get("metadata", 0)["page_id"].alias("page_id"),
            F.coalesce("response.refers_to", "capture_id").alias("holder"),
            "response.record_type",
            "response.bytes",
            "response.digest",
        )
    )
    responses = captures.filter(F.col("record_type") == "response").selectExpr(
        "capture_id AS holder",
        "page_id AS holder_page",
        "bytes AS payload_bytes",
        "digest AS payload_digest",
    )
    return lookup_join(captures, responses, ["holder"], ["capture_id"], "left").select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("holder_page")).alias(
            "refers_to"
        ),
    )


def contaminated_documents(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's benchmark contamination flag and counts of overlapping items and windows.

    ``window_words`` is the length of the longest matching window. Rows with the same id, including
    null, get the same results.
    """
    docs = read_table(spark, source, "documents")
    overlap_stats = (
        find_overlaps(docs, read_table(spark, source, "benchmark"))
        .groupBy("doc_id")
        .agg(
            F.lit(True).alias("contaminated"),
            F.count(F.lit(1)).alias("n_items"),
            F.sum("n_windows").alias("n_windows"),
            F.max("window_words").alias("window_words"),
        )
    )
    return (
        _with_findings(docs.select("doc_id"), overlap_stats)
        .fillna(False)
        .fillna(0, overlap_stats.columns[2:])
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate group, and mark that id as kept."""
    docs = read_table(spark, source, "documents")
    grouped = docs.select("doc_id").join(near_duplicates(docs), "doc_id", "left")
    component = F.coalesce("component_id", "doc_id")
    is_canonical = component == F.col("doc_id")
    return grouped.select(
        "doc_id", component.alias("component_id"), is_canonical.alias("kept")
    )


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """Summarize the license names and notices found in each document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe exact matches of license
    names. ``labels`` also includes variants and notices. ``score`` is the maximum containment of any
    match, or 0 if there are none. Rows with the same id, including null, get the same results.
    """
    scan = scan_licenses(read_table(spark, source, "documents"))
    is_name = F.col("template") < len(NAME_TEMPLATES)

    def concat_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(labels)), ",")

    match_stats = scan.matches.groupBy("doc_id").agg(
        F.count_if(is_name).alias("n_base"),
        F.min(F.when(is_name, F.col("first_word"))).alias("first_word"),
        F.max(F.when(is_name, F.col("first_word"))).alias("last_word"),
        concat_labels(F.when(is_name, F.col("label"))).alias("base_labels"),
        concat_labels(F.col("label")).alias("labels"),
        F.max("containment").alias("score"),
    )
    defaults = {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    return _with_findings(scan.word_counts, match_stats).fillna(defaults)


def train_toxicity_model(
    spark: SparkSession, source: str, docs: DataFrame
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` using the source's labels, excluding the held-out fold."""
    return fit_toxicity(docs, _read_training_labels(spark, source))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability of being toxic and whether its label was held out."""
    docs = read_table(spark, source, "documents")
    return _predict(
        docs,
        train_toxicity_model(spark, source, docs).score(F.col("text")),
        TOXICITY_THRESHOLD,
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's probability of being good text, from a model trained without negative labels."""
    docs = read_table(spark, source, "documents")
    model = fit_quality(
        docs, _read_training_labels(spark, source).filter(F.col("quality") == 1)
    )
    return _predict(docs, model.score(F.col("text")), QUALITY_THRESHOLD)


def url_verdicts(
    spark: SparkSession, source: str, labelled: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page's URL using the longest matching rule, falling back to the tree model.

    The model is trained on ``labelled`` (``url``, ``blocked``), by default the source's ``url_labels``.
    """
    model = fit_url_model(
        read_table(spark, source, "url_labels") if labelled is None else labelled
    )
    return classify_urls(read_table(spark, source, "pages"), model, URL_RULES)


def embedding_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each vector's link count, its group, and whether it is the group's canonical vector.

    Vectors are linked at a cosine similarity threshold of 0.95.
    """
    linked = link_embeddings(read_table(spark, source, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None, max_steps: int | None = MAX_STEPS
) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum of its token ids.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``. See
    :func:`runtally.llm.packing.pack_pieces` for ``max_steps`` and the ``optimality_gap`` column.
    """
    pieces = tokenize_into_pieces(
        docs, _tokenizer_file(tokenizer_dir), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"),
        SEQUENCE_TOKENS,
        max_steps,
    )


def packed_documents(
    spark: SparkSession,
    source: str,
    tokenizer_dir: str | None = None,
    max_steps: int | None = MAX_STEPS,
) -> DataFrame:
    """Run :func:`build_packing_manifest` on all documents in the source."""
    return build_packing_manifest(
        read_table(spark, source, "documents"), tokenizer_dir, max_steps
    )


def infilling_examples(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's fill-in-the-middle split, with digests of the transformed and restored text."""
    return fill_in_middle(
        read_table(spark, source, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore_text(F.col("text"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def compressed_embeddings(spark: SparkSession, source: str) -> DataFrame:
    """Return each valid vector's hex code, its squared error, its label's total error and the codebook digest.

    Null labels form a single group. A label's total error is null if it overflows a bigint.
    """
    embeddings = read_table(spark, source, "embeddings").select(
        "vec_id", "embedding", "label"
    )
    codes, codebooks = compress_vectors(embeddings)
    # Wrap the join key in a struct so that null labels match each other.
    codes = store(codes.withColumn("label", F.struct("label")))
    label_error = F.when(F.every(F.col("error").isNotNull()), F.try_sum("error")).alias(
        "label_error"
    )
    return lookup_join(
        codes, store(codes.groupBy("label").agg(label_error)), ["label"], ["vec_id"]
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(codebooks.sha256()).alias("codebooks_sha256"),
    )


def document_lengths(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    token_counts = count_tokens(
        read_table(spark, source, "documents"), _tokenizer_file(tokenizer_dir)
    )
    is_over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", is_over_limit.alias("over_limit")
    )
