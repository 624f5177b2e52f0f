"""Quality rules whose cutoffs come with a guarantee, after "Learn then Test" (Angelopoulos et al., 2021).

Each rule has a fixed ladder of cutoffs from lenient to strict, so the labelled documents serve as a pure
holdout. A cutoff is *certified* for a stratum if an exact binomial test shows that it rejects no more than
the rule's share of the permitted risk among good documents. The ladder is tested in a fixed sequence, and
the ladders share the error probability by Bonferroni's correction, so all certificates hold at once and
any choice among them is safe. The choice is the cutoff that misjudges the fewest labelled documents.

Everything here is built-in functions, and no text is shuffled or stored.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.expressions import let, named
from tillflow.llm.ngrams import WORD_PATTERN
from tillflow.llm.tables import null_to_empty, private_name, stored, with_struct_fields
from tillflow.operators.skew import skew_join

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
_SYMBOL_PATTERN = "[#*$%&|<>]"
_CUTOFF_GRID_STEPS = 200


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose ``signal``, SQL over its counts, lies beyond a cutoff on the ``lenient`` side."""

    name: str
    signal: str
    lenient: float
    strict: float

    def cutoff(self, step: Column) -> Column:
        return self.lenient + step * (self.strict - self.lenient) / _CUTOFF_GRID_STEPS

    @property
    def first_rejecting_step(self) -> Column:
        """This step of the ladder and all stricter ones reject the document. A null signal passes them all."""
        place = (
            (F.expr(self.signal) - self.lenient)
            / (self.strict - self.lenient)
            * _CUTOFF_GRID_STEPS
        )
        return F.greatest(
            F.least(F.floor(place) + 1, F.lit(_CUTOFF_GRID_STEPS + 1)), F.lit(0)
        )


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", lenient=2, strict=0),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", lenient=1, strict=0),
    Rule(
        "repeated_words", "try_divide(n_repeat_words, n_words)", lenient=0.5, strict=0
    ),
    Rule("long_words", "try_divide(word_chars, n_words)", lenient=15, strict=5),
    Rule("short_words", "try_divide(word_chars, n_words)", lenient=1, strict=5),
)


def _count_repeated_words(words: Column) -> Column:
    """How many words stand in a three-word window that occurs more than once. Sorting brings those together."""

    def covered(ordered: Column) -> Column:
        later = F.sequence(F.lit(1), F.size(ordered) - 1)
        again = F.filter(later, lambda i: ordered[i]["text"] == ordered[i - 1]["text"])
        places = F.transform(
            again,
            lambda i: F.array(
                *(ordered[j]["at"] + k for j in (i - 1, i) for k in range(3))
            ),
        )
        return F.size(F.array_distinct(F.flatten(places)))

    def count(windows: Column) -> Column:
        placed = F.transform(
            windows, lambda window, at: F.struct(window.alias("text"), at.alias("at"))
        )
        return F.when(
            F.size(F.array_distinct(windows)) < F.size(windows),
            let(F.sort_array(placed), covered),
        )

    starts = F.sequence(F.lit(0), F.size(words) - 3)
    windows = F.transform(
        starts, lambda at: F.concat_ws(" ", words[at], words[at + 1], words[at + 2])
    )
    return F.coalesce(F.when(F.size(words) > 3, let(windows, count)), F.lit(0))


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of each whole text, all 0 if it is null, and ``base_failed``: too short or too repetitive.

    ``word_chars`` is the code points in words. ``n_lines`` counts the lines with a word, and ``n_dup_lines``
    those of them that equal an earlier one.
    """
    body = null_to_empty(text)

    def counts(words: Column, lines: Column) -> Column:
        values = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(body, F.lit(_SYMBOL_PATTERN)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in values.items())
        )

    words = F.regexp_extract_all(body, F.lit(WORD_PATTERN), 0)
    lines = F.filter(F.split(body, "\n"), lambda line: line.rlike(WORD_PATTERN))
    counted = with_struct_fields(
        docs, let(words, lambda w: let(lines, lambda filled: counts(w, filled)))
    )
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    return counted.withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | repetitive
    )


def _log_factorial(n: Column) -> Column:
    series = (
        (n + 0.5) * F.log(n)
        - n
        + math.log(2 * math.pi) / 2
        + 1 / (12 * n)
        - 1 / (360 * n**3)
        + 1 / (1260 * n**5)
    )
    return F.when(n <= 20, F.log(F.factorial(n))).otherwise(series)


def binomial_p_value(hits: Column, trials: Column, rate: float) -> Column:
    """The exact chance of at most ``hits`` in ``trials`` at this ``rate``; 1 if that is not below the mean.

    The terms fall off like a bell curve from the one for ``hits``. They are summed until they are far
    below the precision of a double, so a billion trials cost little more than a thousand.
    """
    choices = (
        _log_factorial(trials) - _log_factorial(hits) - _log_factorial(trials - hits)
    )
    last_term = F.exp(
        choices + hits * math.log(rate) + (trials - hits) * math.log1p(-rate)
    )
    counts = F.sequence(
        F.greatest(hits - F.ceil(12 * F.sqrt(hits)) - 40, F.lit(0)), hits
    )
    multiple = F.aggregate(
        counts,
        F.lit(1.0),
        lambda below, k: 1 + below * k * (1 - rate) / ((trials - k + 1) * rate),
    )
    return F.when(hits < trials * rate, last_term * multiple).otherwise(1.0)


@dataclass(frozen=True)
class RiskControl:
    """With probability ``confidence``, the rules together reject at most ``risk`` of any stratum's good documents.

    That assumes labelled documents drawn independently from their stratum, and is about those that pass
    the base checks. A stratum with fewer than ``labels_needed`` good ones cannot be certified alone. With
    ``pool_thin_strata`` it gets the cutoffs certified for all strata together, and otherwise none.
    """

    strata: Sequence[str] = ("lang",)
    rules: Sequence[Rule] = RULES
    risk: float = 0.1
    confidence: float = 0.9
    pool_thin_strata: bool = True
    key: str = "doc_id"
    text: str = "text"

    def __post_init__(self):
        if not (self.rules and 0 < self.risk < 1 and 0 < self.confidence < 1):
            raise ValueError(
                "give at least one rule, and a risk and a confidence between 0 and 1"
            )

    def judge(
        self,
        docs: DataFrame,
        labels: DataFrame,
        is_good: Column,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Per row of ``docs``: key, strata, ``carry``, the counts, ``base_failed``, ``failed_rules`` and ``kept``.

        ``certified_for`` says whose cutoffs applied: the ``stratum``'s, the ``corpus``'s, or null for none.
        Null and empty texts fail the base check, and null is a stratum like any other. Repeated rows get
        the same verdict. Without labels only the base checks reject, and no documents give no rows.
        A carried column with the name of a result is replaced by it. Carrying columns costs one more
        pass over the texts, in place of a copy or a shuffle of them. Texts are counted whole, however long.
        """

        def counted(*columns: str) -> DataFrame:
            needed = docs.select(
                *map(
                    named, dict.fromkeys([self.key, *self.strata, *columns, self.text])
                )
            )
            rows = with_counts(needed, self.text)
            return rows if self.text in columns else rows.drop(self.text)

        counts = stored(counted())
        return self.apply(
            counted(*carry) if carry else counts,
            stored(self.calibrate(counts, labels, is_good)),
        )

    @property
    def _stratum(self) -> Column:
        return F.to_json(F.struct(*self.strata)) if self.strata else F.lit("{}")

    def labels_needed(self, n_strata: int) -> int:
        """The fewest good labelled documents with which a stratum's cutoff can be certified."""
        return math.ceil(
            math.log(self._test_level(n_strata))
            / math.log1p(-self.risk / len(self.rules))
        )

    def _test_level(self, n_strata: int) -> float:
        return (1 - self.confidence) / (
            len(self.rules) * max(1, n_strata + self.pool_thin_strata)
        )

    def calibrate(
        self, counted: DataFrame, labels: DataFrame, is_good: Column
    ) -> DataFrame:
        """The chosen ``cutoff`` of each rule in each certifiable ``stratum`` (null: all together), with its evidence.

        A rule that would do no good has ``step`` -1 and no cutoff. Null labels are ignored, a document
        with conflicting labels counts as good, and repeated rows count once.
        """
        verdicts = (
            labels.groupBy(F.col(self.key).alias("key"))
            .agg(F.bool_or(is_good).alias("good"))
            .dropna()
        )
        steps = F.array(*(rule.first_rejecting_step for rule in self.rules)).alias(
            "steps"
        )
        passed = counted.filter(~F.col("base_failed"))
        labelled = passed.select(
            F.col(self.key).alias("key"), self._stratum.alias("own"), steps
        ).join(verdicts, "key")
        holdout = labelled.distinct().select(
            "own", "good", F.posexplode("steps").alias("rule", "step")
        )
        strata = (
            F.array("own", F.lit(None)) if self.pool_thin_strata else F.array("own")
        )
        cells = holdout.withColumn("stratum", F.explode(strata)).groupBy(
            "stratum", "rule", "step"
        )
        tallies = stored(
            cells.agg(
                F.count_if("good").alias("good"),
                F.count_if(~F.col("good")).alias("bad"),
            )
        )
        level = self._test_level(tallies.select("stratum").dropna().distinct().count())

        # A stricter step never has a smaller p-value, so this filter is the fixed-sequence test.
        certified = self._ladders(tallies).filter(F.col("p_value") <= level)
        ladder = Window.partitionBy("stratum", "rule")
        gain = F.col("bad_rejected") - F.col("good_rejected")
        best = certified.withColumn("best", F.max(gain).over(ladder)).filter(
            gain == F.col("best")
        )
        useful = best.filter((F.col("best") > 0) | (F.col("step") < 0))
        # Of equally good steps the middle one keeps the widest margin to both kinds of documents.
        middle = F.row_number().over(ladder.orderBy("step")) == F.ceil(
            F.count("*").over(ladder) / 2
        )
        cutoffs = F.array(*(rule.cutoff(F.col("step")) for rule in self.rules))
        chosen = (
            useful.withColumn("middle", middle).filter("middle").drop("best", "middle")
        )
        return chosen.withColumns(
            {
                "rule": F.lit([rule.name for rule in self.rules])[F.col("rule")],
                "cutoff": F.when(F.col("step") >= 0, cutoffs[F.col("rule")]),
            }
        )

    def _ladders(self, tallies: DataFrame) -> DataFrame:
        """What each step of each ladder would reject of the holdout, and the p-value of its risk being too high."""

        def total(kind: str, up_to: Column | int) -> Column:
            reached = F.filter("tallies", lambda tally: tally["step"] <= up_to)
            return F.aggregate(
                reached,
                F.lit(0).cast("bigint"),
                lambda so_far, tally: so_far + tally[kind],
            )

        one_per_step = F.collect_list(F.struct("step", "good", "bad"))
        ladders = tallies.groupBy("stratum", "rule").agg(one_per_step.alias("tallies"))
        steps = ladders.withColumn(
            "step", F.explode(F.sequence(F.lit(-1), F.lit(_CUTOFF_GRID_STEPS)))
        )
        counts = {
            "good_labels": total("good", _CUTOFF_GRID_STEPS + 1),
            "good_rejected": total("good", F.col("step")),
            "bad_rejected": total("bad", F.col("step")),
        }
        counted = with_struct_fields(
            steps, F.struct(*(value.alias(name) for name, value in counts.items()))
        ).drop("tallies")
        rule_risk = self.risk / len(self.rules)
        return counted.withColumn(
            "p_value",
            binomial_p_value(F.col("good_rejected"), F.col("good_labels"), rule_risk),
        )

    def apply(self, counted: DataFrame, cutoffs: DataFrame) -> DataFrame:
        """Judge the result of ``with_counts`` by that of ``calibrate``, which may come from another corpus."""
        stratum = private_name("stratum")
        own = private_name("steps")
        by_stratum = cutoffs.groupBy(F.col("stratum").alias(stratum))
        steps = by_stratum.agg(
            F.map_from_entries(F.collect_list(F.struct("rule", "step"))).alias(own)
        )
        pooled = dict(
            cutoffs.filter(F.isnull("stratum")).select("rule", "step").collect()
        )

        def chosen_step(rule: Rule) -> Column:
            return F.coalesce(F.col(own)[rule.name], F.lit(pooled.get(rule.name)))

        failures = (
            F.when(rule.first_rejecting_step <= chosen_step(rule), rule.name)
            for rule in self.rules
        )
        verdicts = {
            "certified_for": F.when(F.isnotnull(own), "stratum").otherwise(
                F.lit("corpus" if pooled else None)
            ),
            "failed_rules": F.array_compact(F.array(*failures)),
        }
        judged = skew_join(
            counted.withColumn(stratum, self._stratum), steps, stratum, "left"
        ).withColumns(verdicts)
        return judged.withColumn(
            "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
        ).drop(stratum, own)
