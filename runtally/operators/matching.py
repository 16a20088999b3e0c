"""Finding the lines that contain a keyword, and the last of them in each run."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtally.functions.text import ASCII_LOWER, ascii_lower, has_keyword, trim_end
from runtally.operators.joins import fits_broadcast, lookup_join
from runtally.workspace import materialize

# Trying up to this many keywords on a line is cheaper than shuffling it.
MAX_KEYWORDS = 64

_GRAM_LENGTHS = (2, 5)


def filter_by_keyword(
    lines: DataFrame, keyword: str | Column, column: str = "line"
) -> DataFrame:
    """Keep the lines that contain the keyword (see :func:`runtally.functions.text.has_keyword`)."""
    return lines.filter(has_keyword(F.col(column), keyword))


def _explode_keyword_matches(
    lines: DataFrame, tests: Mapping[str, Column]
) -> DataFrame:
    """Repeat each line for every ``keyword`` whose test it passes."""
    found = F.array(*[F.when(test, keyword) for keyword, test in tests.items()])
    return lines.withColumn("keyword", F.explode(found)).filter(
        F.col("keyword").isNotNull()
    )


def find_keyword_matches(
    lines: DataFrame, keywords: Sequence[str], column: str = "line"
) -> DataFrame:
    """One row for each line and each of the keywords that it contains, in one scan."""
    tests = {keyword: has_keyword(F.col(column), keyword) for keyword in keywords}
    if not tests:
        raise ValueError("At least one keyword is required")
    return _explode_keyword_matches(lines.filter(reduce(or_, tests.values())), tests)


def join_contained_keywords(texts: DataFrame, keywords: DataFrame) -> DataFrame:
    """``(id, keyword)`` for each of ``texts`` (``id``, ``text``) and each ``keyword`` that it contains.

    This is for more keywords than could be tried on every text. A keyword meets only the texts
    that have its rarest run of a few characters. Keywords of one character match nothing.
    """

    def grams(text: str, length: int) -> Column:
        return F.array_distinct(
            F.regexp_extract_all(text, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
        )

    short, long = _GRAM_LENGTHS
    all_grams = F.concat(grams("text", short), grams("text", long))
    text_grams = texts.select("id", F.explode(all_grams).alias("gram"))
    own_grams = F.when(F.length("keyword") < long, grams("keyword", short)).otherwise(
        grams("keyword", long)
    )
    anchors = materialize(
        keywords.select("keyword", F.explode(own_grams).alias("gram"))
        .join(text_grams.groupBy("gram").count(), "gram")
        .groupBy("keyword")
        .agg(F.min(F.struct("count", "gram"))["gram"].alias("gram"))
    )
    candidates = lookup_join(text_grams, anchors, ["gram"], ["id"]).join(texts, "id")
    return candidates.filter(F.col("text").contains(F.col("keyword"))).select(
        "id", "keyword"
    )


def last_match(
    lines: DataFrame,
    keys: Sequence[str],
    order: str,
    keyword: str | Column,
    column: str = "line",
    runs: DataFrame | None = None,
) -> DataFrame:
    """``(keys, order, output)``: each key's last line that has the keyword, trimmed.

    Without a match, ``order`` is null and ``output`` is empty. ``runs`` adds keys that may have no
    lines. This is a plain aggregation: a task passes on one line per key however long the log is,
    copies do no harm, and it works on streams too.
    """
    matches = has_keyword(F.col(column), keyword)
    candidates = lines.select(
        *keys,
        F.when(matches, F.col(order)).alias(order),
        F.when(matches, F.col(column)).alias("output"),
    )
    if runs is not None:
        candidates = candidates.unionByName(
            runs.select(*keys), allowMissingColumns=True
        )
    return candidates.groupBy(*keys).agg(
        F.max(order).alias(order),
        F.coalesce(trim_end(F.max_by("output", order)), F.lit("")).alias("output"),
    )


def join_lines_to_runs(
    lines: DataFrame, runs: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join shipped lines to one row per run, with the longest logs spread over many tasks."""
    return lookup_join(lines, runs, ["run_id"], spread_by=["line_no"], how=how)


def _collect_keywords_within_limit(tasks: DataFrame) -> list[str]:
    """All the keywords that tasks use, or none if there are more than ``MAX_KEYWORDS``."""
    found = tasks.select("keyword").dropna().distinct().take(MAX_KEYWORDS + 1)
    return sorted(row.keyword for row in found) if len(found) <= MAX_KEYWORDS else []


def find_run_matches(
    lines: DataFrame, runs: DataFrame, tasks: DataFrame, any_case: bool = False
) -> DataFrame:
    """``(run_id, line_no, line, keyword)``, with at least every hit of a run's own ``keyword``.

    Looking up each line's run would shuffle all the logs. But many tasks share few keywords, so
    those are all tried on each line where it is read. Callers then aggregate by run and keyword
    before they join ``runs``. Lines are only joined to runs that fit a broadcast, or if the
    keywords are too many. ``any_case`` ignores the case of ASCII letters.
    """
    lines = lines.select("run_id", "line_no", "line")
    runs = runs.select("run_id", "keyword")
    keywords = [] if fits_broadcast(runs) else _collect_keywords_within_limit(tasks)
    if not keywords:
        line, keyword = map(ascii_lower if any_case else F.col, ["line", "keyword"])
        return join_lines_to_runs(lines, runs).filter(has_keyword(line, keyword))
    if not any_case:
        return find_keyword_matches(lines, keywords)
    folded = F.col("_folded")
    tests = {
        keyword: has_keyword(folded, keyword.translate(ASCII_LOWER))
        for keyword in keywords
    }
    return _explode_keyword_matches(
        lines.withColumn("_folded", ascii_lower("line")), tests
    ).drop("_folded")


def get_last_matches(hits: DataFrame) -> DataFrame:
    """Of each run's hits of each keyword, the one with the greatest ``line_no``."""
    return hits.groupBy("run_id", "keyword").agg(
        F.max("line_no").alias("line_no"), F.max_by("line", "line_no").alias("line")
    )


def with_result_line(runs: DataFrame, tasks: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``output`` to runs with a ``keyword``: the last line that has it, trimmed, or ``''``."""
    found = get_last_matches(find_run_matches(lines, runs, tasks))
    output = F.coalesce(trim_end("line"), F.lit("")).alias("output")
    return runs.join(found, ["run_id", "keyword"], "left").select(*runs.columns, output)
