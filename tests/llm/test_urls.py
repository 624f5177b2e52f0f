import random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import sort_rows, table
from tillflow.llm.urls import ALLOW, BLOCK, UrlRule, classify_urls, train_url_model

LABELLED_URLS_SCHEMA = "url string, blocked boolean"
RULES = [
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(ALLOW, "tie.example", "/"),
    UrlRule(BLOCK, "tie.example", "/"),
]


def generate_labelled_urls(seed, count):
    """Yield synthetic (url, blocked) pairs with unique hosts. One in five has a spam keyword in its host or path."""
    rng = random.Random(seed)

    def random_word():
        return "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 7)))

    for i in range(count):
        host = rng.choice(
            ["casino", "pills"] if i % 10 == 0 else ["news", "wiki", "shop"]
        )
        path = "jackpot" if i % 10 == 1 else rng.choice(["about", "article"])
        yield f"https://{random_word()}{host}{random_word()}.example/{random_word()}/{path}{i}", i % 10 < 2


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *generate_labelled_urls(0, 1_000),
        (None, True),
        ("http://a.example/", None),
    ]
    return train_url_model(
        table(
            spark,
            LABELLED_URLS_SCHEMA,
            rows + rows[:50],
            ["label", "features", "weight"],
        ),
        F.col("blocked"),
    )


def test_unseen_hosts_are_classified_by_character_ngrams(spark, model):
    rows = classify_urls(
        table(spark, LABELLED_URLS_SCHEMA, generate_labelled_urls(1, 500)), model
    ).collect()
    assert sum((row.verdict == BLOCK) == row.blocked for row in rows) / len(rows) > 0.97


def test_longest_matching_rule_overrides_model(spark, model):
    expected = [
        (
            "https://WWW.Example.ORG/es/1?x#y",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", ALLOW),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", ALLOW),
        ("http://casino.org/jackpot", "casino.org", "/jackpot", "org/", ALLOW),
        ("http://casino.example/jackpot", "casino.example", "/jackpot", None, BLOCK),
        ("http://tie.example/", "tie.example", "/", "tie.example/", BLOCK),
    ]
    urls_df = table(
        spark,
        "url string",
        expected,
        ["host", "verdict", "features", "probability", "prediction"],
    )
    classified_df = classify_urls(urls_df, model, RULES).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert sort_rows(classified_df.collect()) == sort_rows(expected)


def test_edge_case_urls_are_parsed_and_scored(spark, model):
    long_path = "/😀" * 100_000
    cases = [
        (None, "", ""),
        (None, "", ""),
        ("", "", ""),
        ("example.org/es/", "", ""),
        ("x://É.ORG?a/b", "É.org", ""),
    ]
    cases += [
        ("a://b/c://d\ne#f", "b", "/c://d\ne"),
        (f"http://h{long_path}", "h", long_path),
    ]
    rows = classify_urls(table(spark, "url string", cases), model, RULES).collect()
    assert sort_rows((row.url, row.host, row.path) for row in rows) == sort_rows(cases)
    assert all(
        row.rule is None and 0 <= row.block_score <= 1 and row.verdict == ALLOW
        for row in rows
    )
    assert classify_urls(table(spark, "url string", []), model, RULES).collect() == []


@pytest.mark.parametrize(
    "labels", [[], [("http://a.example/", True)]], ids=["none", "one kind"]
)
def test_urls_are_allowed_when_training_data_is_missing_a_class(spark, labels):
    model = train_url_model(
        table(spark, LABELLED_URLS_SCHEMA, labels), F.col("blocked")
    )
    (row,) = classify_urls(
        table(spark, "url string", [("http://a.example/",)]), model
    ).collect()
    assert (model, row.block_score, row.verdict) == (None, None, ALLOW)
