"""Quality filtering with a short-circuit rule cascade, using only built-in SQL functions.

Each rule's cost and rejection rate are first measured on a sample. The rules then run in
descending order of rejections per unit of cost, and evaluation stops at the first rule that rejects
a document. The order affects only the cost and the reported reason, never which documents are kept.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinlist.llm.columns import (
    WORD_PATTERN,
    bind,
    text_or_empty,
    with_struct_fields,
    split_words,
)

SAMPLE_ROWS = 2_000
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# A rule is a predicate on non-null text that is true if the text should be rejected.
Rule = Callable[[Column], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's estimated cost per document and the fraction of documents it rejects."""

    name: str
    nanoseconds: float
    selectivity: float

    @property
    def rejections_per_cost(self) -> float:
        return self.selectivity / max(self.nanoseconds, 1.0)


def too_short(text: Column) -> Column:
    """Reject text with fewer than ten words."""
    return ~text.rlike(rf"\A(?:\s*+\S++){{{MIN_WORDS}}}")


def repetitive(text: Column) -> Column:
    """Reject text in which duplicate 5-grams cover more than 20% of the words."""
    return bind(
        split_words(text),
        lambda words: _exceeds_repeat_limit(
            _count_repeated_words(words), _array_size(words)
        ),
    )


def symbol_heavy(text: Column) -> Column:
    """Reject text with more than one markup symbol per five words."""
    return bind(
        _count_symbols(text),
        lambda n: (n > 0) & (5 * n > _count_matches(text, WORD_PATTERN)),
    )


def shouting(text: Column) -> Column:
    """Reject text whose uppercase runs (3+) outnumber words with a lowercase or caseless letter."""
    n_uppercase_runs = _count_matches(text, r"\p{Lu}{2,}+")
    return bind(
        n_uppercase_runs,
        lambda n: (n > 2) & (n > _count_matches(text, r"[\p{Ll}\p{Lo}]\S*+")),
    )


def odd_word_length(text: Column) -> Column:
    """Reject text whose mean word length is below 2 or above 15 characters."""
    return bind(
        split_words(text),
        lambda words: ~_count_word_chars(words).between(
            2 * _array_size(words), 15 * _array_size(words)
        ),
    )


def repeated_lines(text: Column) -> Column:
    """Reject text in which more than half of the non-blank lines duplicate an earlier line."""
    return bind(
        _non_blank_lines(text),
        lambda lines: 2 * _count_duplicates(lines) > F.size(lines),
    )


BASE_RULES: Mapping[str, Rule] = {"too_short": too_short, "repetitive": repetitive}
CONTENT_RULES: Mapping[str, Rule] = {
    "symbol_heavy": symbol_heavy,
    "shouting": shouting,
    "odd_word_length": odd_word_length,
    "repeated_lines": repeated_lines,
}


def filter_by_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = CONTENT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as kept, unchanged.

    No metrics are reported here, so the base rules run as part of the cascade too.
    """
    return docs.filter(
        first_failed_rule(docs, {**BASE_RULES, **rules}, sample_rows).isNull()
    )


def evaluate_quality(
    docs: DataFrame,
    rules: Mapping[str, Rule] = CONTENT_RULES,
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add quality metrics and the filter result to each row, without a shuffle.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and
    ``n_repeat_words``; ``base_failed`` is derived from them. Only documents that pass the base
    rules are checked against ``rules``, and ``rejected_by`` names the first rule that they fail.
    ``kept`` is the overall result.

    Rows are evaluated independently on their full text, regardless of id, so duplicate rows get
    identical results. Null, empty or blank text has all metrics 0 and fails the base rules.
    """
    with_metrics = with_struct_fields(docs, bind(text_or_empty(), _compute_metrics))
    n_words = F.col("n_words")
    base_failed = (n_words < MIN_WORDS) | _exceeds_repeat_limit(
        F.col("n_repeat_words"), n_words
    )
    rejected_by = F.when(
        ~F.col("base_failed"), first_failed_rule(docs, rules, sample_rows)
    )
    return (
        with_metrics.withColumn("base_failed", base_failed)
        .withColumn("rejected_by", rejected_by)
        .withColumn("kept", ~F.col("base_failed") & F.col("rejected_by").isNull())
    )


def first_failed_rule(
    docs: DataFrame, rules: Mapping[str, Rule], sample_rows: int
) -> Column:
    """Build the cascade for ``docs``: a column with the name of the first failed rule, or null."""
    checks = [
        F.when(rules[estimate.name](text_or_empty()), F.lit(estimate.name))
        for estimate in estimate_rules(docs, rules, sample_rows)
    ]
    return F.coalesce(*checks, F.lit(None).cast("string"))


def estimate_rules(
    docs: DataFrame, rules: Mapping[str, Rule], sample_rows: int = SAMPLE_ROWS
) -> list[RuleEstimate]:
    """Profile each rule on about ``sample_rows`` random rows; return estimates in cascade order.

    Rules that reject nothing in the sample come last, cheapest first.
    """
    if not rules:
        return []
    sample = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    timings = F.array(*(_time_rule(name, rule) for name, rule in rules.items()))
    means = (
        sample.select(F.inline(timings)).groupBy("name").avg("nanoseconds", "rejected")
    )
    stats_by_rule = {name: stats for name, *stats in means.collect()}
    estimates = [
        RuleEstimate(name, *stats_by_rule.get(name, (0.0, 0.0))) for name in rules
    ]
    return sorted(
        estimates, key=lambda rule: (-rule.rejections_per_cost, rule.nanoseconds)
    )


def _time_rule(name: str, rule: Rule) -> Column:
    """Time one evaluation of a rule. The clock is read inside the task to exclude job overhead."""
    now = F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("long")
    return bind(
        now,
        lambda start: F.struct(
            F.lit(name).alias("name"),
            F.when(rule(text_or_empty()), 1).otherwise(0).alias("rejected"),
            (now - start).alias("nanoseconds"),
        ),
    )


def _compute_metrics(text: Column) -> Column:
    return bind(
        split_words(text),
        lambda words: F.struct(
            _array_size(words).alias("n_words"),
            _count_word_chars(words).alias("word_chars"),
            _count_symbols(text).alias("n_symbols"),
            bind(_non_blank_lines(text), _count_duplicates).alias("n_dup_lines"),
            _count_repeated_words(words).alias("n_repeat_words"),
        ),
    )


def _exceeds_repeat_limit(n_repeat_words: Column, n_words: Column) -> Column:
    return 100 * n_repeat_words > MAX_REPEAT_PERCENT * n_words


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams. Most texts have none and skip the sort."""

    def build_ngram(word: Column, index: Column) -> Column:
        return F.concat_ws(
            " ", word, *(words[index + offset] for offset in range(1, REPEAT_WINDOW))
        )

    def count_covered(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda text, i: F.struct(text.alias("text"), i.alias("at"))
        )
        starts = bind(F.sort_array(indexed), _find_repeat_starts)
        return F.when(
            _count_duplicates(ngrams) > 0, bind(starts, _count_covered_words)
        ).otherwise(0)

    start_words = F.slice(
        words, 1, F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0))
    )
    return bind(F.transform(start_words, build_ngram), count_covered)


def _find_repeat_starts(by_text: Column) -> Column:
    def has_duplicate(ngram: Column, index: Column) -> Column:
        return ngram["text"].isin(
            *(F.get(by_text, index + offset)["text"] for offset in (-1, 1))
        )

    return F.sort_array(F.filter(by_text, has_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(REPEAT_WINDOW))

    counts = F.transform(starts, count_newly_covered)
    return F.aggregate(counts, F.lit(0).cast("long"), lambda acc, count: acc + count)


def _non_blank_lines(text: Column) -> Column:
    return F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))


def _count_duplicates(values: Column) -> Column:
    return _array_size(values) - F.size(F.array_distinct(values))


def _count_word_chars(words: Column) -> Column:
    return F.length(F.array_join(words, "")).cast("long")


def _count_symbols(text: Column) -> Column:
    return _count_matches(text, "[#*$%&|<>]")


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _array_size(values: Column) -> Column:
    return F.size(values).cast("long")
