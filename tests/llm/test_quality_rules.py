import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_text,
    read_rows,
    uses_python_udf,
    table,
    split_words,
)
from tillflow.llm import queries
from tillflow.llm.quality_rules import RiskControl, Rule, binomial_p_value, with_counts

COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
LABELS_SCHEMA = "doc_id bigint, quality int"


def compute_expected_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def compute_expected_p_value(hits, trials, rate):
    def binomial_pmf(k):
        log_binom_coeff = (
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        )
        return math.exp(
            log_binom_coeff + k * math.log(rate) + (trials - k) * math.log1p(-rate)
        )

    return math.fsum(map(binomial_pmf, range(hits + 1)))


def test_counts_match_python_reference(spark):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "a b c A b c",
        "x\nx\n x\n\n\nx",
        "#<&>|",
        generate_text(rng, 150_000, 60),
    ]
    texts += [
        "".join(rng.choices("ab \n\t#", k=rng.randrange(300))) for _ in range(200)
    ]
    counts_df = with_counts(
        table(spark, DOCS_SCHEMA, enumerate(texts), ["n_words"])
    ).select("doc_id", *COUNT_COLUMNS)
    assert sort_rows(counts_df.collect()) == sort_rows(
        (i, *compute_expected_counts(text)) for i, text in enumerate(texts)
    )
    assert not uses_python_udf(counts_df)


def test_p_values_are_exact(spark):
    cases = [
        (0, 1),
        (0, 300),
        (3, 500),
        (19, 1_000),
        (25, 2_000),
        (19_700, 1_000_000),
        (19_999, 1_000_000),
    ]
    cases_df = table(spark, "hits bigint, trials bigint", [*cases, (0, 0), (9, 10)])
    actual = cases_df.select(
        "*", binomial_p_value(F.col("hits"), F.col("trials"), 0.02)
    ).collect()
    expected = {case: compute_expected_p_value(*case, 0.02) for case in cases} | {
        (0, 0): 1,
        (9, 10): 1,
    }
    assert {(hits, trials): p for hits, trials, p in actual} == pytest.approx(
        expected, rel=1e-7
    )


def test_calibration_selects_strictest_cutoff_within_risk_bound(spark):
    # Good documents are evenly distributed below each stratum's upper bound. Far more bad documents overlap the upper
    # half of that range, so stricter cutoffs would reject more of them but violate the risk bound.
    upper_bounds, rows = {"low": 0.4, "high": 0.8, None: 0.6}, []
    for lang, upper_bound in upper_bounds.items():
        rows += [(lang, upper_bound * (i + 0.5) / 1_000, 1) for i in range(1_000)]
        rows += [
            (lang, upper_bound * (0.5 + (i + 0.5) / 4_000), 0) for i in range(3_000)
        ]
    rows += [("thin", 0.1, 1), ("thin", 0.99, 0)]
    docs_df = table(
        spark,
        "doc_id bigint, lang string, x double, quality int",
        [(i, *row) for i, row in enumerate(rows)],
    )
    docs_df = docs_df.withColumn("base_failed", F.lit(False))
    risk_control = RiskControl(
        rules=[Rule("x", "x", lenient=1, strict=0)], risk=0.1, confidence=0.95
    )
    cutoffs_df = risk_control.calibrate(docs_df, docs_df, F.col("quality") == 1)
    cutoff_by_stratum = {row.stratum: row.cutoff for row in cutoffs_df.collect()}
    assert len(cutoff_by_stratum) == 4
    for lang in upper_bounds:
        good_scores = [
            x for row_lang, x, quality in rows if row_lang == lang and quality
        ]
        candidates = [1 - step / 200 for step in range(201)]
        strictest = min(
            c
            for c in candidates
            if compute_expected_p_value(
                sum(x > c for x in good_scores), len(good_scores), 0.1
            )
            <= 0.05 / 5
        )
        assert cutoff_by_stratum[
            f'{{"lang":"{lang}"}}' if lang else "{}"
        ] == pytest.approx(strictest)
    results = risk_control.apply(docs_df, cutoffs_df).collect()
    false_rejections = Counter(
        row.lang for row in results if row.quality and not row.kept
    )
    assert all(60 < false_rejections[lang] < 100 for lang in upper_bounds)
    sparse_stratum_results = {
        (row.quality, row.kept, row.certified_for)
        for row in results
        if row.lang == "thin"
    }
    assert sparse_stratum_results == {(1, True, "corpus"), (0, False, "corpus")}


def test_edge_case_rows_with_insufficient_labels_use_only_base_checks(spark):
    noisy_text = generate_text(random.Random(0), 60).replace("w", "#")
    rows = [
        (0, None, "en"),
        (1, "", None),
        (2, noisy_text, None),
        (2, noisy_text, None),
        (None, noisy_text, "en"),
    ]
    docs_df = table(
        spark, f"{DOCS_SCHEMA}, lang string", rows, ["kept", "good", "step"]
    )
    labels_df = table(spark, LABELS_SCHEMA, [(2, 0), (2, 1), (None, 1), (0, None)])
    result_df = queries.apply_quality_rules(
        docs_df, labels_df, ["kept", "step"]
    ).select("doc_id", "kept", "certified_for", "step")
    assert sort_rows(result_df.collect()) == sort_rows(
        (doc_id, bool(text), None, "nonsense") for doc_id, text, _ in rows
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        queries.apply_quality_rules(
            table(spark, f"{DOCS_SCHEMA}, lang string", []),
            table(spark, LABELS_SCHEMA, []),
        ).collect()
        == []
    )


def test_corpus_counts_match_reference_and_low_quality_docs_are_rejected(spark, corpus):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, corpus).collect()
    }
    expected = {
        doc["doc_id"]: compute_expected_counts(doc["text"])
        for doc in read_rows(corpus, "documents")
    }
    assert {
        doc_id: tuple(row[name] for name in COUNT_COLUMNS)
        for doc_id, row in rows_by_id.items()
    } == expected
    labelled_ids = {label["doc_id"] for label in read_rows(corpus, "labels")}
    unlabelled_rows = [
        row
        for doc_id, row in rows_by_id.items()
        if doc_id not in labelled_ids and not row.base_failed
    ]
    clean_kept_flags = [row.kept for row in unlabelled_rows if row.n_symbols == 0]
    assert sum(clean_kept_flags) / len(clean_kept_flags) > 0.97
    assert {
        row.kept for row in unlabelled_rows if row.n_symbols > 0.3 * row.n_words
    } == {False}
    assert not any(row.kept for row in rows_by_id.values() if row.base_failed)
