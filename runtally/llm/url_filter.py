"""Classify URLs with rules and gradient-boosted trees on lexical features, using only DataFrame operations."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runtally.llm.boosting import BoostedTrees, fit_trees
from runtally.llm.scratch import store
from runtally.llm.training import bounded_sample
from runtally.llm.words import text_or_empty

# Prior weight, in examples, for smoothing a suffix's block rate towards the overall rate.
SMOOTHING = 20
# A suffix or word seen on fewer hosts would only leak those hosts' labels to the trees.
MIN_HOSTS = 5
# A word is suspect if at least this fraction of the hosts that use it are blocked.
SUSPECT_SHARE = 0.8

_URL_PARTS_PATTERN = "://([^/?#]*)([^?#]*)(?:\\?([^#]*))?"
_SUFFIX_COLUMNS = ("top_level", "domain", "extension")
_TOKENIZED_PARTS = ("host", "path")


class Rule(NamedTuple):
    """A rule that applies ``verdict`` to URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _extract_url_part(url: Column, group: int) -> Column:
    return F.regexp_extract(url, _URL_PARTS_PATTERN, group)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text after the first ``://`` up to ``/``, ``?`` or ``#``, or empty if absent."""
    return F.translate(
        _extract_url_part(F.coalesce(url, F.lit("")), 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def _count_chars(col_name: str, characters: str) -> Column:
    return F.length(F.regexp_replace(col_name, f"[^{characters}]+", ""))


def _entropy(col_name: str) -> Column:
    def add_entropy_term(acc: Column, character: Column) -> Column:
        probability = 1 - F.length(F.replace(F.col(col_name), character)) / F.greatest(
            F.length(col_name), F.lit(1)
        )
        return acc - probability * F.log2(probability)

    entropy = F.aggregate(
        F.array_distinct(F.split(col_name, "")), F.lit(0.0), add_entropy_term
    )
    return F.when(F.length(col_name) > 0, entropy).otherwise(0.0)


def _lexical_features() -> dict[str, Column]:
    def digit_ratio(col_name: str) -> Column:
        return _count_chars(col_name, "0-9") / F.greatest(F.length(col_name), F.lit(1))

    return {
        "url_length": F.length("url"),
        "host_length": F.length("host"),
        "path_length": F.length("path"),
        "host_depth": _count_chars("host", "."),
        "path_depth": _count_chars("path", "/"),
        "host_hyphens": _count_chars("host", "-"),
        "url_digit_ratio": digit_ratio("url"),
        "host_digit_ratio": digit_ratio("host"),
        "url_entropy": _entropy("url"),
        "host_entropy": _entropy("host"),
        "n_parameters": F.regexp_count("query", F.lit("[^&]+")),
    }


def extract_url_features(urls: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return ``passthrough_cols`` plus the components, suffixes and lexical features of ``url``."""
    url = text_or_empty("url")
    parts = [
        url.alias("url"),
        extract_host(url).alias("host"),
        _extract_url_part(url, 2).alias("path"),
        _extract_url_part(url, 3).alias("query"),
    ]
    suffixes = {
        "top_level": F.substring_index("host", ".", -1),
        "domain": F.substring_index("host", ".", -2),
        "extension": F.regexp_extract("path", r"\.([A-Za-z0-9]{1,5})\z", 1),
    }
    return urls.select(*passthrough_cols, *parts).withColumns(
        suffixes | _lexical_features()
    )


def _extract_words(part: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.lower(part), F.lit("[a-z]{3,}"), 0))


@dataclass(frozen=True)
class UrlStatistics:
    """Suffix and word statistics. They come from a bounded sample, so they are safe to broadcast."""

    suffixes: DataFrame
    base_rate: float
    suspect_words: dict[str, list[str]]

    @classmethod
    def of(cls, examples: DataFrame) -> "UrlStatistics":
        """Compute statistics from :func:`extract_url_features` output with a ``label`` column."""
        is_common = F.col("hosts") >= MIN_HOSTS
        host_count = F.count_distinct("host").alias("hosts")
        suffixes = (
            examples.unpivot(["host", "label"], list(_SUFFIX_COLUMNS), "kind", "suffix")
            .groupBy("kind", "suffix")
            .agg(
                host_count,
                F.count(F.lit(1)).alias("n"),
                F.count_if("label").alias("blocked"),
            )
        )

        def find_suspect_words(part: str) -> list[str]:
            host_words_df = examples.select(
                "host", "label", F.explode(_extract_words(part)).alias("word")
            ).distinct()
            word_stats_df = host_words_df.groupBy("word").agg(
                host_count, F.avg(F.col("label").cast("int")).alias("share")
            )
            suspect_df = word_stats_df.filter(
                is_common & (F.col("share") >= SUSPECT_SHARE)
            )
            return sorted(row.word for row in suspect_df.collect())

        base_rate = examples.agg(F.avg(F.col("label").cast("int"))).first()[0] or 0.0
        return cls(
            store(suffixes.filter(is_common)),
            base_rate,
            {part: find_suspect_words(part) for part in _TOKENIZED_PARTS},
        )

    def added_to(self, features_df: DataFrame) -> DataFrame:
        """Add each suffix's frequency and smoothed block rate, and the counts of suspect words."""
        for kind in _SUFFIX_COLUMNS:
            lookup_df = self.suffixes.filter(F.col("kind") == kind).selectExpr(
                f"suffix AS {kind}", "n", "blocked"
            )
            n = F.coalesce("n", F.lit(0))
            blocked = F.coalesce("blocked", F.lit(0))
            features_df = (
                features_df.join(F.broadcast(lookup_df), kind, "left")
                .withColumn(f"{kind}_count", n)
                .withColumn(
                    f"{kind}_rate",
                    (blocked + SMOOTHING * self.base_rate) / (n + SMOOTHING),
                )
                .drop("n", "blocked")
            )
        return features_df.withColumns(
            {f"{part}_suspects": self._suspects_in(part) for part in _TOKENIZED_PARTS}
        )

    def _suspects_in(self, part: str) -> Column:
        return F.size(
            F.filter(
                _extract_words(part), lambda word: word.isin(self.suspect_words[part])
            )
        )


class UrlModel(NamedTuple):
    """Boosted trees and the statistics used to derive some of their features."""

    trees: BoostedTrees
    statistics: UrlStatistics


def fit_url_model(
    labelled_df: DataFrame,
    max_examples: int = 50_000,
    n_trees: int = 10,
    max_depth: int = 4,
    learning_rate: float = 0.6,
) -> UrlModel:
    """Train on at most ``max_examples`` distinct rows of ``labelled_df`` (``url``, ``blocked``).

    Rows with a null are ignored, a URL with both labels counts once in each class, and other
    columns are never read. With no blocked examples, including empty input, the model allows
    every URL.
    """
    labels = labelled_df.select(
        "url", F.col("blocked").cast("boolean").alias("label")
    ).dropna()
    examples = store(
        extract_url_features(bounded_sample(labels, max_examples), "label")
    )
    statistics = UrlStatistics.of(examples)
    features = [
        *_lexical_features(),
        *(f"{part}_suspects" for part in _TOKENIZED_PARTS),
    ]
    features += [
        f"{kind}_{name}" for kind in _SUFFIX_COLUMNS for name in ("count", "rate")
    ]
    return UrlModel(
        fit_trees(
            store(statistics.added_to(examples)),
            features,
            n_trees,
            max_depth,
            learning_rate,
        ),
        statistics,
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    host = F.col("host")
    best_match = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(
        rules, key=lambda rule: (len(rule.host + rule.path), rule.verdict == "block")
    ):
        is_match = ((host == rule.host) | host.endswith(f".{rule.host}")) & F.col(
            "path"
        ).startswith(rule.path)
        rule_struct = F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        )
        best_match = F.when(is_match, rule_struct).otherwise(best_match)
    return best_match


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, score)`` for each row of ``pages`` (``page_id``, ``url``).

    ``score`` is the model's probability that the URL should be blocked. The longest matching rule sets the
    verdict, with ties resolved to block. If no rule matches, URLs scoring at least ``threshold`` are blocked.
    This takes a single scan and no shuffle, so it is unaffected by host skew.

    A URL that is null or has no ``://`` has an empty host and path, matches no rule and is classified by
    the model. URLs may have any length. Null ids and duplicate rows are preserved, other
    columns are never read, and empty input returns no rows.
    """
    features_df = model.statistics.added_to(extract_url_features(pages, "page_id"))
    scored_df = features_df.withColumns(
        {"score": model.trees.probability(), "ruling": _longest_matching_rule(rules)}
    )
    model_verdict = F.when(F.col("score") >= threshold, "block").otherwise("allow")
    verdict = F.coalesce("ruling.verdict", model_verdict).alias("verdict")
    return scored_df.select("page_id", "host", "path", "ruling.rule", verdict, "score")
