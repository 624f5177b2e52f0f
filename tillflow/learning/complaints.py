"""Classify reviews as complaints with a bag-of-words Naive Bayes model.

The vocabulary grows with the reviews, so the model is a table of word weights and scoring is a join.
"""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.functions.clock import timestamp_lit
from tillflow.sources.lake import Lake, Snapshot

WORD_WEIGHTS = "complaint_word_weights"
MIN_GOOD_SCORE = 3

_PRIOR_TABLE = "complaint_prior"
# Pseudo-count added to each word, split by the class prior, to shrink the weights of rare words.
_PSEUDO_REVIEWS = 30
_TEXT_COLUMNS = ["review_comment_title", "review_comment_message"]


def get_reviews_with_text(reviews: DataFrame) -> DataFrame:
    """Return reviews that have a creation date and a title or message, labelled with ``is_bad``."""
    with_text_df = reviews.filter(F.length(F.concat_ws("", *_TEXT_COLUMNS)) > 0).dropna(
        subset=["review_creation_date"]
    )
    return with_text_df.withColumn("is_bad", F.col("review_score") < MIN_GOOD_SCORE)


def _words() -> Column:
    """Tokenize the title and message into distinct lowercase words and symbols."""
    text = F.lower(F.concat_ws(" ", *_TEXT_COLUMNS))
    return F.array_distinct(
        F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]++|\p{So}|[!?]"), 0)
    )


def train(lake: Lake, reviews: DataFrame, created_before: datetime) -> None:
    """Train on the labelled reviews from ``get_reviews_with_text`` and save the model to the lake."""
    train_df = reviews.filter(
        F.col("review_creation_date") < timestamp_lit(created_before)
    ).dropna(subset=["is_bad"])
    total_count, bad_count = train_df.agg(F.count("*"), F.count_if("is_bad")).head()
    bad_rate = (bad_count + 1) / (total_count + 2)
    prior_log_odds = math.log(bad_rate / (1 - bad_rate))

    grouped_by_word = train_df.select(
        "is_bad", F.explode(_words()).alias("word")
    ).groupBy("word")
    smoothed_bad_count = F.count_if("is_bad") + _PSEUDO_REVIEWS * bad_rate
    smoothed_good_count = F.count_if(~F.col("is_bad")) + _PSEUDO_REVIEWS * (
        1 - bad_rate
    )
    # Use decimal weights so that identical texts get identical scores regardless of summation order.
    weight = (F.log(smoothed_bad_count / smoothed_good_count) - prior_log_odds).cast(
        "decimal(8,6)"
    )
    with lake.transaction() as transaction:
        transaction.replace(WORD_WEIGHTS, grouped_by_word.agg(weight.alias("weight")))
        transaction.marks[_PRIOR_TABLE] = prior_log_odds


def predict(model: Snapshot, reviews: DataFrame) -> DataFrame:
    """Predict ``bad_probability`` for each review from ``get_reviews_with_text``, ignoring out-of-vocabulary words."""
    review_cols = ["order_id", "review_id", "is_bad"]
    words_df = reviews.select(*review_cols, F.explode_outer(_words()).alias("word"))
    weighted_df = words_df.join(model.read(WORD_WEIGHTS), "word", "left")
    log_odds = (
        F.coalesce(F.sum("weight").cast("double"), F.lit(0.0))
        + model.marks[_PRIOR_TABLE]
    )
    return weighted_df.groupBy(*review_cols).agg(
        (1 / (1 + F.exp(-log_odds))).alias("bad_probability")
    )
