"""Quality rules applied as a short-circuit cascade, using only DataFrame operations.

Each rule's run time and rejection rate are profiled on a sample. The rules then run in order of rejections per unit of
time, stopping at a document's first rejection. The order affects the cost, but never whether a document is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    avg,
    coalesce,
    concat_ws,
    explode,
    get,
    least,
    length,
    lit,
    lower,
    reflect,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from matchform.llm.columns import (
    WORD_PATTERN,
    unique_column_name,
    let,
    repartition_if_small,
    text_or_empty,
    split_words,
)

PHRASE_WORDS = 5
SYMBOL_PATTERN = "[#*$%&|<>]+"
# Common English insults. Terms that also have a harmless meaning get half the weight.
INSULTS = dict.fromkeys(
    "asshole bastard bitch cretin dickhead dimwit dumbass halfwit idiot idiotic idiots imbecile jackass lowlife moron "
    "moronic morons scumbag slut twat whore".split(),
    2,
) | dict.fromkeys(
    "clown disgusting jerk loser pathetic scum stupid trash worthless".split(), 1
)


def _count_matching_chars(text: Column, pattern: str) -> Column:
    return length(array_join(regexp_extract_all(text, lit(pattern), 0), ""))


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    return let(values, lambda array: size(array) - size(array_distinct(array)))


def _count_repeated_phrase_words(words: Column) -> Column:
    """Count words in repeated n-grams. A cheap hash check skips the sort and comparison for most texts."""
    starts = sequence(lit(0), size(words) - PHRASE_WORDS)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(PHRASE_WORDS)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["phrase"] == get(sorted_ngrams, i - 1)["phrase"]) | (
                ngram["phrase"] == get(sorted_ngrams, i + 1)["phrase"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(positions: Column) -> Column:
        counts = transform(
            positions,
            lambda start, i: least(start - get(positions, i - 1), lit(PHRASE_WORDS)),
        )
        return aggregate(counts, lit(0), lambda acc, x: acc + x)

    hashes = transform(starts, lambda start: xxhash64(*get_ngram(start)))
    ngrams = transform(
        starts,
        lambda i: struct(
            concat_ws(" ", *get_ngram(i)).alias("phrase"), i.alias("start")
        ),
    )
    no_duplicates = (size(words) <= PHRASE_WORDS) | (_count_duplicates(hashes) == 0)
    return when(no_duplicates, 0).otherwise(
        let(let(sort_array(ngrams), find_duplicate_starts), count_covered_words)
    )


# Metrics available to rules, computed from a text and its words.
QUALITY_METRICS: Mapping[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: size(words),
    "word_chars": lambda text, words: length(concat_ws("", words)),
    "n_symbols": lambda text, words: _count_matching_chars(text, SYMBOL_PATTERN),
    "n_capitals": lambda text, words: _count_matching_chars(text, r"\p{Lu}+"),
    "n_lines": lambda text, words: size(_non_blank_lines(text)),
    "n_dup_lines": lambda text, words: _count_duplicates(_non_blank_lines(text)),
    "n_repeat_words": lambda text, words: _count_repeated_phrase_words(words),
    "n_echoes": lambda text, words: size(
        F.filter(words, lambda word, i: word == get(words, i - 1))
    ),
}


class Rule(NamedTuple):
    """``rejects`` builds a predicate from ``text`` and ``QUALITY_METRICS``, by name. Only those used are computed."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


def ratio_rule(name: str, numerator: str, denominator: str, max_percent: float) -> Rule:
    """Build a rule that rejects a text when one metric exceeds ``max_percent`` of another."""
    return Rule(
        name,
        lambda metrics: 100 * metrics[numerator] > max_percent * metrics[denominator],
    )


def word_list_rule(
    name: str,
    terms: Iterable[str] | Mapping[str, int],
    max_percent: float,
    min_weight: int = 1,
) -> Rule:
    """Build a rule that rejects a text when ``terms`` make up more than ``max_percent`` of its words.

    Terms match whole runs of letters, ignoring case. The distinct matches must also have a total weight of at least
    ``min_weight``. Each term has weight 1, unless ``terms`` is a mapping of weights.
    """
    weights = {
        word.lower(): terms[word] if isinstance(terms, Mapping) else 1 for word in terms
    }

    def add_weight(acc: Column, word: Column) -> Column:
        return acc + coalesce(
            *(when(word == term, weight) for term, weight in weights.items()), lit(0)
        )

    def rejects(metrics: Mapping[str, Column]) -> Column:
        def exceeds_thresholds(matches: Column) -> Column:
            exceeds_percent = (
                100 * size(matches).cast("long") > max_percent * metrics["n_words"]
            )
            distinct_matches = array_distinct(
                transform(matches, lambda token: lower(token))
            )
            return exceeds_percent & (
                aggregate(distinct_matches, lit(0), add_weight) >= min_weight
            )

        tokens = regexp_extract_all(metrics["text"], lit(r"\p{L}+"), 0)
        return let(
            F.filter(tokens, lambda token: lower(token).isin(sorted(weights))),
            exceeds_thresholds,
        )

    return Rule(name, rejects)


TOO_SHORT = Rule("too_short", lambda metrics: metrics["n_words"] < 10)
REPEATED_PHRASES = ratio_rule("repeated_phrases", "n_repeat_words", "n_words", 20)
DEFAULT_RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    ratio_rule("repeated_lines", "n_dup_lines", "n_lines", 50),
    ratio_rule("stuttering", "n_echoes", "n_words", 30),
    ratio_rule("symbols", "n_symbols", "n_words", 25),
    ratio_rule("shouting", "n_capitals", "word_chars", 40),
    word_list_rule("abuse", INSULTS, 0.5, min_weight=3),
    Rule(
        "word_length",
        lambda metrics: ~try_divide(metrics["word_chars"], metrics["n_words"]).between(
            2, 15
        ),
    ),
)


class RuleProfile(NamedTuple):
    """A rule with its rejection rate and mean run time per document, measured on a sample."""

    rule: Rule
    rejected_share: float
    nanoseconds: float


def _build_metric_columns(text: Column, words: Column) -> dict[str, Column]:
    return {"text": text} | {
        name: metric(text, words).cast("long")
        for name, metric in QUALITY_METRICS.items()
    }


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int = 1000
) -> list[RuleProfile]:
    """Profile every rule on about ``sample_rows`` random documents, reading the executor's clock between rules."""
    text = text_or_empty()

    def nano_time() -> Column:
        return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")

    def time_rules(words: Column) -> Column:
        metrics = _build_metric_columns(text, words)
        return F.array(
            nano_time(),
            *(
                col
                for rule in rules
                for col in (rule.rejects(metrics).cast("long"), nano_time())
            ),
        )

    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    trials = sample.select(
        explode(transform(F.array(split_words(text)), time_rules)).alias("trial")
    )
    trial = F.col("trial")
    result_indices = range(1, 2 * len(rules), 2)
    means = trials.select(
        *(
            F.array(avg(trial[i]), avg(trial[i + 1] - trial[i - 1]))
            for i in result_indices
        )
    ).first()
    return [
        RuleProfile(rule, rate or 0.0, max(nanos or 0.0, 1.0))
        for rule, (rate, nanos) in zip(rules, means or ())
    ]


def order_rules_by_efficiency(profiles: Sequence[RuleProfile]) -> list[Rule]:
    """Sort rules by descending rejections per unit of time, breaking ties by lower run time."""
    ranked = sorted(
        profiles,
        key=lambda profile: (
            -profile.rejected_share / profile.nanoseconds,
            profile.nanoseconds,
        ),
    )
    return [profile.rule for profile in ranked]


def apply_cascade(
    docs: DataFrame, cascade: Sequence[Rule], report: Sequence[str] = ()
) -> DataFrame:
    """Add ``rejected_by`` (the first rule in ``cascade`` to reject the row), ``kept`` and the metrics in ``report``."""
    text = text_or_empty()

    def evaluate(words: Column) -> Column:
        metrics = _build_metric_columns(text, words)

        def build_result(reported: Column) -> Column:
            computed = {name: reported[i] for i, name in enumerate(report)}
            failures = (
                when(rule.rejects(metrics | computed), rule.name) for rule in cascade
            )
            first_failure = coalesce(*failures, lit(None).cast("string"))
            return struct(
                *(value.alias(name) for name, value in computed.items()),
                first_failure.alias("rejected_by"),
            )

        return let(F.array(*(metrics[name] for name in report)), build_result)

    # A generator prevents Spark from inlining the whole expression into each column and into downstream filters.
    result_col = unique_column_name(docs, "judged")
    evaluated = repartition_if_small(docs).withColumn(
        result_col, explode(transform(F.array(split_words(text)), evaluate))
    )
    columns = {name: F.col(result_col)[name] for name in (*report, "rejected_by")}
    return evaluated.withColumns(
        {**columns, "kept": columns["rejected_by"].isNull()}
    ).drop(result_col)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    report: Sequence[str] = (),
    sample_rows: int = 1000,
) -> DataFrame:
    """Order ``rules`` by profiling a sample and apply them to each full text, adding the ``apply_cascade`` columns.

    Columns with the same names are replaced, and all others pass through. Rows are evaluated independently, so ids may
    be null or duplicated. Null text is treated as empty, which the default rules reject as too short. Empty input gives
    an empty result. If several rules would reject a text, ``rejected_by`` depends on the profiled order.
    """
    return apply_cascade(
        docs, order_rules_by_efficiency(profile_rules(docs, rules, sample_rows)), report
    )
