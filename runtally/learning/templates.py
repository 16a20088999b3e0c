"""Mine message templates from log lines.

A line's *shape* is the line with every field that contains a digit masked. When enough shapes differ
in only one word, they are merged into a template in which that word is also a variable. Mining runs
on distinct shapes, so its cost is largely independent of how often each one occurs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runtally.functions.bitmaps import bit_mask, word_index
from runtally.functions.text import trim_end
from runtally.operators.joins import lookup_join, materialize_for_size_stats
from runtally.operators.matching import join_contained_keywords
from runtally.sources.tables import read_table
from runtally.workspace import materialize, materialize_counting

WILDCARD = "<*>"

# ANSI colour codes, zero-width characters and leading whitespace.
_FORMATTING_PATTERN = r"\x1B\[[0-9;]*+m|\p{Cf}|\A\s++"
_FIELD_WITH_DIGIT_PATTERN = r"(?<![^\s=])[^\s=0-9]*+[0-9][^\s=]*+"
_REPEATED_WILDCARD_PATTERN = r"<\*>(?:\s++<\*>)++"
# Whitespace, a key with its '=', or any other field. Concatenating the tokens restores the text.
_TOKEN_PATTERN = r"\s++|[^\s=]*+=|[^\s=]++"

# A position is variable if it has at least _MIN_VALUES distinct values, and that count times the number
# of other words reaches _MIN_EVIDENCE. Short messages therefore need more values than long ones.
_MIN_VALUES = 3
_MIN_EVIDENCE = 9


def extract_line_shape(line: Column) -> Column:
    """Trim the line, strip its formatting and replace fields that contain a digit with ``<*>``."""
    cleaned = trim_end(F.regexp_replace(line, _FORMATTING_PATTERN, ""))
    return _collapse_wildcards(
        F.regexp_replace(cleaned, _FIELD_WITH_DIGIT_PATTERN, WILDCARD)
    )


def _collapse_wildcards(template: Column) -> Column:
    return F.regexp_replace(template, _REPEATED_WILDCARD_PATTERN, WILDCARD)


def _tokenize(template: Column | str) -> Column:
    return F.regexp_extract_all(template, F.lit(_TOKEN_PATTERN), 0)


def _is_word(token: Column) -> Column:
    return (token != WILDCARD) & token.rlike(r"\S")


def _generalize_templates(templates: DataFrame) -> DataFrame:
    """Return ``(template, wider)`` for the distinct templates in which another word can become a wildcard.

    A position's *context* is a hash of all the other tokens. XORing the token's hash out of the
    template's hash computes it in constant time, regardless of line length. The first word is never
    masked, since it usually identifies the message type.
    """
    token, position = F.col("token"), F.col("place")
    token_hashes = F.transform("tokens", lambda text, index: F.xxhash64(index, text))
    token_positions = (
        templates.select(
            F.xxhash64("template").alias("id"), _tokenize("template").alias("tokens")
        )
        .select(
            "id",
            F.aggregate(
                token_hashes, F.lit(0).cast("bigint"), lambda acc, x: acc.bitwiseXOR(x)
            ).alias("whole"),
            F.size(F.filter("tokens", _is_word)).alias("words"),
            "tokens",
        )
        .select("id", "whole", "words", F.posexplode("tokens").alias("place", "token"))
        .filter((position > 0) & token.rlike(r"\S") & ~token.endswith("="))
        .select(
            "id",
            "place",
            F.xxhash64(
                position, F.col("whole").bitwiseXOR(F.xxhash64(position, token))
            ).alias("context"),
            (token == WILDCARD).alias("is_variable"),
            (F.col("words") - (token != WILDCARD).cast("int")).alias("other_words"),
        )
    )
    value_count = F.col("count")
    variable_contexts = materialize(
        token_positions.groupBy("context", "other_words")
        .count()
        .filter(
            (value_count >= _MIN_VALUES)
            & (value_count * F.col("other_words") >= _MIN_EVIDENCE)
        )
    )
    positions_to_mask = (
        lookup_join(
            token_positions.filter("NOT is_variable"),
            variable_contexts,
            ["context"],
            ["id"],
            "left_semi",
        )
        .groupBy("id")
        .agg(F.collect_list("place").alias("places"))
    )
    masked_tokens = F.transform(
        _tokenize("template"),
        lambda text, index: F.when(
            F.array_contains("places", index), WILDCARD
        ).otherwise(text),
    )
    return templates.join(
        positions_to_mask, F.xxhash64("template") == F.col("id")
    ).select(
        "template", _collapse_wildcards(F.array_join(masked_tokens, "")).alias("wider")
    )


def learn_templates(shapes: DataFrame) -> DataFrame:
    """Return ``(shape, template)`` for each distinct ``shape``, generalizing templates until convergence."""
    mapping = materialize(
        shapes.select("shape", F.col("shape").alias("template")).distinct()
    )
    changed = True
    while changed:
        generalized = _generalize_templates(mapping.select("template").distinct())
        mapping, changed = materialize_counting(
            lookup_join(
                mapping.select("shape", "template"),
                generalized,
                ["template"],
                ["shape"],
                "left",
            ).select(
                "shape",
                F.coalesce("wider", "template").alias("template"),
                F.col("wider").isNotNull().alias("changed"),
            ),
            F.col("changed"),
        )
    return mapping.drop("changed")


def _mask_numbers(lines: DataFrame) -> DataFrame:
    """Add ``masked`` to non-null lines, replacing every number with 0. This is cheap and preserves the shape."""
    non_null_lines = lines.filter(F.col("line").isNotNull())
    return non_null_lines.withColumn("masked", F.regexp_replace("line", "[0-9]+", "0"))


def learn_messages(lines: DataFrame) -> DataFrame:
    """Return ``(message_id, template, example)`` for each distinct line after masking numbers."""
    messages = materialize(
        _mask_numbers(lines)
        .groupBy(F.xxhash64("masked").alias("message_id"))
        .agg(F.min("line").alias("example"))
        .withColumn("shape", extract_line_shape(F.col("example")))
    )
    message_templates = lookup_join(
        messages, learn_templates(messages), ["shape"], ["message_id"]
    )
    return materialize_for_size_stats(
        message_templates.select("message_id", "template", "example")
    )


def count_run_templates(
    lines: DataFrame, messages: DataFrame | None = None
) -> DataFrame:
    """Return ``(run_id, template, n_lines)`` with the line count per run and template.

    ``messages`` is the output of :func:`learn_messages`, computed from ``lines`` by default. Null lines
    are ignored and redelivered lines are deduplicated. Counting shuffles line hashes rather than text.
    """
    messages = learn_messages(lines) if messages is None else messages
    return _aggregate_by_template(_count_message_lines(lines), messages)


def _count_message_lines(lines: DataFrame) -> DataFrame:
    """Count lines per run, message and ``word`` of the line-number bitmap, deduplicating redeliveries."""
    return (
        _mask_numbers(lines)
        .groupBy(
            "run_id", F.xxhash64("masked").alias("message_id"), word_index("line_no")
        )
        .agg(F.bit_count(F.bit_or(bit_mask("line_no"))).alias("n_lines"))
    )


def _aggregate_by_template(line_counts: DataFrame, messages: DataFrame) -> DataFrame:
    return materialize(
        lookup_join(
            line_counts, messages.drop("example"), ["message_id"], ["run_id", "word"]
        )
        .groupBy("run_id", "template")
        .agg(F.sum("n_lines").alias("n_lines"))
    )


def _select_best_keywords(templates: DataFrame, messages: DataFrame) -> DataFrame:
    """Select the word or phrase that best identifies each template's lines by substring match.

    ``messages`` must include ``n_lines``. Candidates contain no digits, so each matches either all of
    a message's lines or none. Testing one example per message therefore gives exact counts.
    """
    literal_parts = F.split("template", r"<\*>")
    phrases = F.transform(
        literal_parts, lambda part: F.regexp_replace(part, r"\A\s++|\s++\z", "")
    )
    candidates = F.array_union(phrases, F.filter(_tokenize("template"), _is_word))
    candidates = materialize(
        templates.select("template", "n_lines", F.explode(candidates).alias("keyword"))
    )
    examples = messages.select(
        F.col("message_id").alias("id"), F.col("example").alias("text")
    )
    match_counts = materialize(
        join_contained_keywords(examples, candidates.select("keyword").distinct())
        .join(messages, F.col("id") == F.col("message_id"))
        .groupBy("keyword", "template")
        .agg(F.sum("n_lines").alias("own"))
    )
    keyword_totals = match_counts.groupBy("keyword").agg(F.sum("own").alias("matched"))
    precision = (F.col("own") / F.col("matched")).alias("keyword_precision")
    recall = (F.col("own") / F.col("n_lines")).alias("keyword_recall")
    # Break ties by preferring single words (less fragile), then longer keywords (fewer accidental matches).
    is_single_word = ~F.col("keyword").rlike(r"\s")
    score = F.struct(
        precision * recall,
        is_single_word,
        F.length("keyword"),
        "keyword",
        precision,
        recall,
    )
    return (
        lookup_join(
            candidates.join(match_counts, ["keyword", "template"]),
            keyword_totals,
            ["keyword"],
            ["template"],
        )
        .groupBy("template")
        .agg(F.max(score).alias("best"))
    )


def mine_log_templates(spark: SparkSession, source: str) -> DataFrame:
    """Return one row per log template, with ``<*>`` for its variables and a keyword that identifies it.

    ``keyword`` is a word or phrase from the template, evaluated the same way keywords are matched: as
    a literal substring of a line. ``keyword_precision`` is the fraction of matching lines that belong
    to this template, and ``keyword_recall`` is the fraction of the template's lines that match. A
    template whose ``n_lines`` equals its ``n_runs`` is logged once per run, as a result line should be.
    """
    lines = read_table(spark, source, "run_lines")
    messages = learn_messages(lines)
    line_counts = materialize(_count_message_lines(lines))
    templates = materialize(
        _aggregate_by_template(line_counts, messages)
        .groupBy("template")
        .agg(F.sum("n_lines").alias("n_lines"), F.count(F.lit(1)).alias("n_runs"))
        .join(
            messages.groupBy("template").agg(F.min("example").alias("example")),
            "template",
        )
    )
    message_counts = line_counts.groupBy("message_id").agg(
        F.sum("n_lines").alias("n_lines")
    )
    keywords = _select_best_keywords(
        templates, materialize(messages.join(message_counts, "message_id"))
    )
    return templates.join(keywords, "template", "left").select(
        "template",
        F.regexp_count("template", F.lit(r"<\*>")).alias("n_variables"),
        "n_lines",
        "n_runs",
        "best.keyword",
        "best.keyword_precision",
        "best.keyword_recall",
        "example",
    )
