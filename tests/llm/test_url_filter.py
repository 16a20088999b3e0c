import math
import random
import re
from collections import Counter
from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from runtally.frames import create_local_dataframe
from runtally.llm.boosting import fit_trees
from runtally.llm.queries import URL_RULES, url_verdicts
from runtally.llm.url_filter import (
    Rule,
    extract_url_features,
    fit_url_model,
    classify_urls,
)
from tests.llm.support import generate_vocabulary, with_clashing_columns
from tests.support import sorted_rows

LABELLED_SCHEMA = "url string, blocked boolean"


def make_pages_df(spark, rows):
    return with_clashing_columns(
        create_local_dataframe(spark, rows, "page_id bigint, url string")
    )


def test_trees_learn_feature_interaction(spark):
    df = spark.range(3000).selectExpr(
        "id", "id % 10 AS a", "id % 7 AS b", "id % 11 AS noise"
    )
    df = df.withColumn("label", F.expr("(a < 3) != (b < 2)"))
    model = fit_trees(
        df.filter("id < 2000"), ["noise", "a", "b"], trees=2, depth=2, rate=1.0
    )
    assert (
        df.filter("id >= 2000")
        .filter((model.probability() >= 0.5) != F.col("label"))
        .isEmpty()
    )


def reference_boosting(rows, labels, n_trees, max_depth, learning_rate):
    """Fit gradient-boosted trees by exhaustive split search and return each row's predicted probability."""
    margins = [math.log((sum(labels) + 0.01) / (labels.count(False) + 1))] * len(rows)

    def compute_gradient_stats(indices):
        gradient = sum(probabilities[n] - labels[n] for n in indices)
        return gradient, 1 + sum(
            probabilities[n] * (1 - probabilities[n]) for n in indices
        )

    def score_nodes(*nodes):
        return sum(
            gradient**2 / hessian
            for gradient, hessian in map(compute_gradient_stats, nodes)
        )

    def grow_tree(indices, remaining_depth):
        splits = [
            (
                [n for n in indices if rows[n][feature] <= threshold],
                [n for n in indices if rows[n][feature] > threshold],
            )
            for feature, threshold in sorted(
                {candidate for n in indices for candidate in enumerate(rows[n])}
            )
        ]
        best_split = max(splits, key=lambda split: score_nodes(*split))
        if remaining_depth and score_nodes(*best_split) - score_nodes(indices) > 1:
            return [
                leaf
                for child in best_split
                for leaf in grow_tree(child, remaining_depth - 1)
            ]
        return [indices]

    for _ in range(n_trees):
        probabilities = [1 / (1 + math.exp(-margin)) for margin in margins]
        for leaf in grow_tree(range(len(rows)), max_depth):
            gradient, hessian = compute_gradient_stats(leaf)
            for n in leaf:
                margins[n] -= learning_rate * max(-4, min(4, gradient / hessian))
    return [1 / (1 + math.exp(-margin)) for margin in margins]


def test_trees_match_exhaustive_split_search(spark):
    rng = random.Random(0)
    rows = [rng.choices(range(8), k=3) for _ in range(600)]
    labels = [a * b + rng.gauss(0, 6) > 3 * c for a, b, c in rows]
    train_rows = [(n, *row, label) for n, (row, label) in enumerate(zip(rows, labels))]
    train_df = create_local_dataframe(
        spark, train_rows, "id int, a int, b int, c int, label boolean"
    )
    model = fit_trees(train_df, ["a", "b", "c"], trees=3, depth=2, rate=0.5)
    actual = [
        probability
        for _, probability in sorted_rows(train_df.select("id", model.probability()))
    ]
    assert actual == pytest.approx(
        reference_boosting(rows, labels, 3, 2, 0.5), abs=1e-6
    )


def test_url_features_match_reference(spark):
    def digit_ratio(text):
        return sum(map(str.isdigit, text)) / len(text)

    def entropy(text):
        return -sum(
            n / len(text) * math.log2(n / len(text)) for n in Counter(text).values()
        )

    urls = [
        "https://A-1.b-c.Example.com/x/é9/y.tar.gz?a=1&&b&c=2#d&e",
        "http://aaaa",
        "ftp://10.0.0.1/a.b/",
    ]
    for url, row in zip(
        urls,
        sorted(
            extract_url_features(
                make_pages_df(spark, enumerate(urls)), "page_id"
            ).collect()
        ),
    ):
        _, host, path, query, _ = urlsplit(url)
        host, expected = host.lower(), {
            "n_parameters": len(list(filter(None, query.split("&"))))
        }
        for name, text in (("url", url), ("host", host)):
            expected |= {
                f"{name}_digit_ratio": digit_ratio(text),
                f"{name}_entropy": entropy(text),
            }
        expected |= {
            "url_length": len(url),
            "host_length": len(host),
            "path_length": len(path),
        }
        expected |= {"host_depth": host.count("."), "path_depth": path.count("/")}
        expected |= {
            "host_hyphens": host.count("-"),
            "extension": "gz" * path.endswith(".gz"),
        }
        expected |= {
            "top_level": host.split(".")[-1],
            "domain": ".".join(host.split(".")[-2:]),
        }
        assert {name: row[name] for name in expected} == pytest.approx(expected)


# Synthetic URL templates and their labels. Each feature of a blocked template also appears in an allowed one.
URL_TEMPLATES = {
    "https://www.uni-{name}.{top}/{other}.html": False,
    "https://my-{name}.example.{top}/": False,
    "https://{name}.example.{top}/": False,
    "https://{name}.{top}/{other}": False,
    "https://{name}.{top}/wiki/{word}": False,
    "https://{name}.{cheap}/{other}": False,
    "https://{name}24.{top}/find?q={other}&page=2&sort=1": False,
    "https://cdn.{name}.{top}/{code}/{code}.js": False,
    "https://a.b.{other}.{name}.{top}/{other}.php": False,
    "https://{word}.{name}.{top}/": True,
    "https://{word}-{name}.example.{top}/{other}": True,
    "https://{code}.{top}/": True,
    "https://{name}.{cheap}/go?q={other}&id=2&to=1": True,
    "https://a.b.{other}.{name}.{cheap}/{other}.php": True,
}


def generate_labelled_urls(seed, names, n):
    rng = random.Random(seed)
    for template, blocked in rng.choices(list(URL_TEMPLATES.items()), k=n):
        keyword = rng.choice(["casino", "porn", "pills"])
        tld = rng.choice(["com", "net", "de"])
        parts = {
            "name": rng.choice(names),
            "other": rng.choice(names),
            "code": rng.randbytes(6).hex(),
        }
        yield template.format(
            word=keyword, top=tld, cheap=rng.choice(["top", "xyz"]), **parts
        ), blocked


def test_classifies_unseen_hosts_by_multiple_features_not_hyphens_alone(
    spark, tmp_path, capsys
):
    names = generate_vocabulary()
    train_rows = list(generate_labelled_urls(0, names[::2], 3000))
    test_rows = list(generate_labelled_urls(1, names[1::2], 1000))
    fixed_cases = [
        ("https://www.uni-hamburg.de/", False),
        ("https://my-library.example.com/", False),
    ]
    fixed_cases += [
        ("https://casino.example.com/", True),
        ("https://porn.example.net/", True),
    ]
    train_df = create_local_dataframe(
        spark, [*train_rows, train_rows[0], (None, True), ("x", None)], LABELLED_SCHEMA
    )
    with_clashing_columns(train_df).write.parquet(str(tmp_path / "url_labels.parquet"))
    urls, labels = zip(*fixed_cases, *test_rows)
    make_pages_df(spark, enumerate(urls)).write.parquet(str(tmp_path / "pages.parquet"))

    classified_df = url_verdicts(spark, str(tmp_path))
    predictions = [
        verdict == "block"
        for _, verdict in sorted_rows(classified_df.select("page_id", "verdict"))
    ]
    true_positives = sum(map(min, predictions, labels))
    assert (
        true_positives / sum(predictions) >= 0.95
        and true_positives / sum(labels) >= 0.95
    )
    assert predictions[:4] == [False, False, True, True]
    classified_df.explain()
    plan = capsys.readouterr().out
    assert (
        len(set(re.findall(r"WHEN \((?:cast\()?(\w+)#\d+L?(?: as double\))? <=", plan)))
        >= 4
    )
    assert "Python" not in plan and "Exchange hashpartitioning" not in plan


def test_rules_handle_edge_case_urls(spark):
    cases = [
        (None, "", "", None, "allow"),
        ("", "", "", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("http://example.org", "example.org", "", None, "allow"),
        (
            "HTTP://A.Example.ORG/es/x?u=a://b/",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        ("http://example.org/ES/#/es/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/en/12", "badexample.org", "/en/12", "org/", "allow"),
        (
            "http://example.org/en/12",
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://com/de/", "com", "/de/", "com/de/", "block"),
        ("http://É.com?/de/", "É.com", "", None, "allow"),
        (
            "http://x.com/fr/\n" + "y" * 100_000,
            "x.com",
            "/fr/\n" + "y" * 100_000,
            "com/fr/",
            "allow",
        ),
        ("http://tie.net/", "tie.net", "/", "tie.net/", "block"),
    ]
    rules = [*URL_RULES, Rule("block", "tie.net"), Rule("allow", "tie.net")]
    model = fit_url_model(create_local_dataframe(spark, [], LABELLED_SCHEMA))
    rows = [(n, case[0]) for n, case in enumerate(cases)]
    classified_df = classify_urls(
        make_pages_df(spark, [(None, None), *rows, rows[-1]]), model, rules
    ).drop("score")
    expected = [(n, *case[1:]) for n, case in enumerate(cases)]
    assert sorted_rows(classified_df) == [
        (None, *cases[0][1:]),
        *expected,
        expected[-1],
    ]
    assert classify_urls(make_pages_df(spark, []), model, rules).isEmpty()
