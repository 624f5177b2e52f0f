"""URL filtering with explicit rules, falling back to logistic regression on hashed character n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.expressions import nested_lit, let
from tillflow.llm.tables import interim, null_to_empty, private_name, with_struct_fields

ALLOW, BLOCK = "allow", "block"
MAX_LABELLED_URLS = 100_000
_NUM_FEATURES = 1 << 18
_NGRAM_LENGTHS = (3, 4, 5)
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


@dataclass(frozen=True)
class UrlRule:
    """Allows or blocks URLs on ``host`` or any of its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = ""

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"a rule must {ALLOW} or {BLOCK}")


def url_host(url: Column | str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty without ``://``."""
    return F.translate(
        F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 1),
        ascii_uppercase,
        ascii_lowercase,
    )


def url_path(url: Column | str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return F.regexp_extract(null_to_empty(url), _HOST_AND_PATH_PATTERN, 2)


def _char_ngrams(url_part: Column, prefix: str) -> Column:
    """Return a URL part's character n-grams, with boundary markers. ``prefix`` distinguishes host from path n-grams."""
    padded = F.concat(F.lit("^"), F.lower(url_part), F.lit("$"))
    ngrams = F.concat(
        *(
            F.regexp_extract_all(padded, F.lit(f"(?s)(?=(.{{{n}}}))."))
            for n in _NGRAM_LENGTHS
        )
    )
    return F.transform(ngrams, lambda ngram: F.concat(F.lit(prefix), ngram))


def _with_features(df: DataFrame, url: str, output_col: str) -> DataFrame:
    ngrams_col = private_name("grams")
    ngrams_df = df.withColumn(
        ngrams_col,
        F.concat(
            _char_ngrams(url_host(url), "host "), _char_ngrams(url_path(url), "path ")
        ),
    )
    return (
        HashingTF(
            numFeatures=_NUM_FEATURES,
            binary=True,
            inputCol=ngrams_col,
            outputCol=output_col,
        )
        .transform(ngrams_df)
        .drop(ngrams_col)
    )


def train_url_model(
    labelled: DataFrame,
    is_blocked: Column,
    *,
    url: str = "url",
    max_urls: int = MAX_LABELLED_URLS,
    regularization: float = 0.01,
) -> LogisticRegressionModel | None:
    """Train on a deterministic sample of at most ``max_urls`` labelled URLs, with balanced class weights.

    Null URLs and labels are ignored. URLs are deduplicated and count as blocked if any of their labels is.
    Returns None unless the sample contains both classes.
    """
    url_labels = labelled.groupBy(F.col(url).alias("url")).agg(
        F.bool_or(is_blocked).cast("double").alias("label")
    )
    with interim(
        url_labels.dropna().orderBy(F.xxhash64("url"), "url").limit(max_urls)
    ) as sample:
        n_total, n_blocked = sample.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if n_blocked in (0, n_total):
            return None
        class_weight = F.when(F.col("label") == 1, n_total / n_blocked).otherwise(
            n_total / (n_total - n_blocked)
        )
        estimator = LogisticRegression(
            regParam=regularization,
            weightCol="weight",
            standardization=False,
            maxIter=40,
        )
        return estimator.fit(
            _with_features(sample, "url", "features").withColumn("weight", class_weight)
        )


def _with_block_score(
    df: DataFrame, url: str, model: LogisticRegressionModel | None
) -> DataFrame:
    if model is None:
        return df.withColumn("block_score", F.lit(None).cast("double"))
    features_col = private_name("features")
    prob_col = private_name("chances")
    column_params = {model.featuresCol: features_col, model.probabilityCol: prob_col}
    disabled_outputs = {model.predictionCol: "", model.rawPredictionCol: ""}
    scored = model.transform(
        _with_features(df, url, features_col), column_params | disabled_outputs
    )
    return scored.withColumn("block_score", vector_to_array(F.col(prob_col))[1]).drop(
        features_col, prob_col
    )


def _longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the longest matching rule, breaking ties by longer host and then by block over allow."""
    ranked = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rules_array = nested_lit(
        [
            {"host": rule.host.lower(), "path": rule.path, "verdict": rule.verdict}
            for rule in ranked
        ],
        "array<struct<host: string, path: string, verdict: string>>",
    )

    def matches_url(rule: Column) -> Column:
        host_matches = (host == rule["host"]) | host.endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & path.startswith(rule["path"])

    return F.get(F.filter(rules_array, matches_url), 0)


def classify_urls(
    df: DataFrame,
    model: LogisticRegressionModel | None,
    rules: Sequence[UrlRule] = (),
    *,
    url: str = "url",
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, the model's ``block_score``, the longest matching ``rule``, and the ``verdict``.

    If no rule matches, a URL is blocked when its score exceeds ``threshold``, or allowed if there is no model.
    A URL that is null or has no ``://`` is classified with an empty host and path. Rows are classified
    independently, without truncation or a shuffle. Existing columns with these names are overwritten.
    Duplicate rows are preserved, and empty input gives empty output. Ties in rule length go to the longer host.
    """

    def classify(parts: Column) -> Column:
        host, path = parts[0], parts[1]
        rule = _longest_matching_rule(host, path, rules)
        prediction = F.when(F.col("block_score") > threshold, BLOCK).otherwise(ALLOW)
        rule_name = F.concat(rule["host"], rule["path"])
        verdict = F.coalesce(rule["verdict"], prediction)
        return F.struct(
            host.alias("host"),
            path.alias("path"),
            rule_name.alias("rule"),
            verdict.alias("verdict"),
        )

    return with_struct_fields(
        _with_block_score(df, url, model),
        let(F.array(url_host(url), url_path(url)), classify),
    )
