"""Quality filtering by weak supervision. Rows are processed with built-in Spark functions only.

Heuristic rules vote on each text or abstain. `label_model` estimates each rule's accuracy from the
whole corpus, and a document is kept if it is more likely good than bad. A single negative vote can
therefore be outweighed by positive votes from the other rules.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    col,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tillsight.llm.corpus import (
    WORD_PATTERN,
    evaluate_once,
    coalesce_empty,
    with_struct_fields,
    split_words,
)
from tillsight.llm.label_model import ABSTAIN, BAD, GOOD, LabelModel, fit_label_model
from tillsight.session import checkpoint

# Base thresholds, enforced regardless of the rule votes.
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

MIN_PROBABILITY = 0.5
REPEAT_WINDOW = 3

# Common function words, by language.
STOP_WORDS = {
    "en": "the of and to a in is that it for with was",
    "de": "der die und in den von zu das mit sich auf ist",
    "fr": "de la le et les des en un du une que est",
    "es": "de la que el en y a los del se las por",
}

# Character classes to count in each text, keyed by output column.
CHARACTER_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_non_letters": r"[^\p{L}\p{M}\x20\x09-\x0D]",
    "n_capitals": r"\p{Lu}",
}


def rule_votes() -> dict[str, Column]:
    """Return each rule's vote on the `measure` columns. Rules abstain between their thresholds."""

    def ratio(numerator: str, denominator: str) -> Column:
        return try_divide(numerator, denominator)

    def vote(is_good: Column, is_bad: Column) -> Column:
        return when(is_bad, BAD).when(is_good, GOOD).otherwise(ABSTAIN)

    def vote_by_threshold(
        metric: Column, good_below: float, bad_above: float
    ) -> Column:
        return vote(metric < good_below, metric > bad_above)

    word_length = ratio("word_chars", "n_words")
    num_stop_words = col("n_stop_words")
    sentence_length = col("n_words") / greatest("n_sentences", lit(1))
    return {
        "symbols": vote_by_threshold(ratio("n_symbols", "n_words"), 0.02, 0.1),
        "non_letters": vote_by_threshold(
            ratio("n_non_letters", "word_chars"), 0.08, 0.2
        ),
        "capitals": vote_by_threshold(ratio("n_capitals", "word_chars"), 0.1, 0.4),
        "repeated_words": vote_by_threshold(
            ratio("n_repeat_words", "n_words"), 0.2, 0.4
        ),
        "repeated_lines": vote_by_threshold(ratio("n_dup_lines", "n_lines"), 0.1, 0.3),
        "odd_endings": vote_by_threshold(ratio("n_odd_endings", "n_words"), 0.05, 0.2),
        "word_length": vote(word_length.between(3.5, 8), ~word_length.between(3, 10)),
        "stop_words": vote(
            num_stop_words >= 3, (num_stop_words < 2) & (col("n_words") >= MIN_WORDS)
        ),
        "sentences": vote(sentence_length.between(5, 50), sentence_length > 100),
    }


def assess_quality(
    docs: DataFrame, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Compute quality metrics, fit the label model and score each document, dropping `text`.

    Returns one row per input row, including duplicates. The columns added by `measure` and
    `apply_label_model` overwrite existing columns with the same names. Null text is treated as
    empty and fails the base thresholds. Other columns may be null, and empty input returns an
    empty result.
    """
    metrics = checkpoint(measure(docs).drop("text"))
    return apply_label_model(
        metrics, fit_label_model(metrics, len(rule_votes())), min_probability
    )


def measure(docs: DataFrame) -> DataFrame:
    """Add the metrics used by the rules, computed over the full `text`, and the `votes` array.

    `word_chars` counts code points in words. `n_dup_lines` counts lines that contain a word and
    duplicate an earlier line. `n_repeat_words` counts words covered by a repeated word trigram.
    """
    text = coalesce_empty("text")
    stop_words = split(lit(" ".join(STOP_WORDS.values())), " ")

    def count_matches(pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": size(array_intersect(words, stop_words)),
            "n_sentences": count_matches(r"[.!?。](?![^\s\"')»”])"),
            "n_odd_endings": count_matches(r"[#*$%&|<>=~^_!?](?<![^!?][!?])(?!\S)"),
            **{
                name: count_matches(pattern)
                for name, pattern in CHARACTER_COUNT_PATTERNS.items()
            },
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    lines_expr = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    fields = evaluate_once(
        split_words(text),
        lambda words: evaluate_once(
            lines_expr, lambda lines: build_metrics(words, lines)
        ),
    )
    return with_struct_fields(docs, fields).withColumn(
        "votes", array(*rule_votes().values())
    )


def apply_label_model(
    metrics: DataFrame, model: LabelModel, min_probability: float = MIN_PROBABILITY
) -> DataFrame:
    """Add `base_failed`, the `quality_probability` predicted by `model`, and the `kept` flag."""
    num_words = col("n_words")
    base_failed = (num_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * num_words
    )
    scored = metrics.withColumns(
        {
            "base_failed": base_failed,
            "quality_probability": model.probability(col("votes")),
        }
    )
    meets_threshold = col("quality_probability") >= min_probability
    return scored.withColumn("kept", ~col("base_failed") & meets_threshold)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams, sorting so that duplicates are adjacent.

    Integers sort much faster than strings, so a first pass finds candidates by hash and only those
    are compared as strings.
    """
    offsets = range(REPEAT_WINDOW)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in offsets]

    def find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
        def is_duplicate(sorted_entries: Column, entry: Column, i: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_entries, i + step)) for step in (-1, 1)
            )
            return (key(entry) == prev_key) | (key(entry) == next_key)

        return evaluate_once(
            sort_array(entries),
            lambda sorted_entries: F.filter(
                sorted_entries, lambda entry, i: is_duplicate(sorted_entries, entry, i)
            ),
        )

    def pack_hash_and_start(start: Column) -> Column:
        return shiftleft(F.hash(*get_ngram(start)).cast("long"), 32) + start

    def resolve_ngram(candidate: Column) -> Column:
        start = candidate.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    candidates = find_duplicates(
        transform(starts, pack_hash_and_start), lambda entry: shiftright(entry, 32)
    )
    duplicates = find_duplicates(
        transform(candidates, resolve_ngram), lambda entry: entry["phrase"]
    )
    positions = transform(
        duplicates["start"], lambda i: array(*(i + step for step in offsets))
    )
    num_repeated_words = size(array_distinct(flatten(positions)))
    return when(size(words) > REPEAT_WINDOW, num_repeated_words).otherwise(0)
