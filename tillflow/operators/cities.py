"""Standardize city names so that reports do not split a city's metrics across spelling variants."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillflow.session import materialize_with_stats

# All Unicode whitespace characters, and the combining diacritical marks.
_WHITESPACE_PATTERN = re.compile(
    r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
)
_ACCENT_PATTERN = re.compile(r"[\u0300-\u036f]")


def _normalize_city(city_col: str) -> Column:
    """Lowercase a city name, strip its accents, and trim and collapse whitespace.

    Uses a pandas UDF because Spark has no built-in Unicode decomposition.
    """

    def normalize_name(name: str) -> str:
        return _WHITESPACE_PATTERN.sub(
            " ", _ACCENT_PATTERN.sub("", unicodedata.normalize("NFD", name.lower()))
        ).strip(" ")

    @F.pandas_udf("string")
    def normalize_names_udf(names: pd.Series) -> pd.Series:
        return names.map(normalize_name)

    return normalize_names_udf(city_col)


def _most_frequent_value(
    counts: DataFrame, group_col: str, value_col: str, output_col: str
) -> DataFrame:
    totals = counts.groupBy(group_col, value_col).agg((-F.sum("count")).alias("rarity"))
    return totals.groupBy(group_col).agg(
        F.min(F.struct("rarity", value_col))[value_col].alias(output_col)
    )


def standardize_cities(locations: DataFrame) -> DataFrame:
    """Add ``standard_city`` and ``outcome`` to a DataFrame with ``city`` and ``zip_prefix`` columns.

    Names that differ only in case, accents or whitespace map to their most frequent spelling. A missing
    city is imputed with the most frequent city for its zip prefix. Ties resolve to the lexicographically
    smallest value. The Python UDF processes each distinct name only once.
    """
    counts = materialize_with_stats(
        locations.dropna(subset=["city"]).groupBy("city", "zip_prefix").count()
    )
    normalized_names = materialize_with_stats(
        counts.select("city").distinct().withColumn("form", _normalize_city("city"))
    ).where(F.col("form") != "")
    normalized_counts = counts.join(normalized_names, "city")
    canonical_spellings = _most_frequent_value(
        normalized_counts, "form", "city", "spelling"
    )
    name_lookup = materialize_with_stats(
        normalized_names.join(canonical_spellings, "form").select("city", "spelling")
    )
    top_city_by_zip = _most_frequent_value(
        normalized_counts.dropna(), "zip_prefix", "form", "form"
    )
    zip_lookup = materialize_with_stats(
        top_city_by_zip.join(canonical_spellings, "form").select(
            "zip_prefix", F.col("spelling").alias("guess")
        )
    )

    outcome = (
        F.when(F.col("spelling") == F.col("city"), "kept")
        .when(F.col("spelling").isNotNull(), "respelled")
        .when(F.col("guess").isNotNull(), "filled")
        .otherwise("unknown")
    )
    joined = locations.join(name_lookup, "city", "left").join(
        zip_lookup, "zip_prefix", "left"
    )
    return joined.select(
        *locations.columns,
        F.coalesce("spelling", "guess").alias("standard_city"),
        outcome.alias("outcome"),
    )
