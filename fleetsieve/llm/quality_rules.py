"""Heuristic quality rules, compiled from a table of thresholds into one Spark projection.

The metrics follow Rae et al., "Scaling Language Models: Methods, Analysis & Insights from
Training Gopher", 2021, appendix A.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from fleetsieve.llm.frames import (
    WORD_PATTERN,
    bind_once,
    document_text,
    unpack_rows,
    split_words,
)
from fleetsieve.llm.words import STOP_WORDS
from fleetsieve.operators.projection import compute_once

COUNTS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_exclamations": "exclamation marks",
    "n_stop_words": "words that are stop words, in lower case or capitalised",
    "n_repeat_words": "words in a run of three that the text holds twice or more",
    "n_lines": "lines with a word",
    "n_dup_lines": "such lines that equal an earlier one",
    "n_bullet_lines": "such lines that start with a bullet",
    "n_ellipsis_lines": "such lines that end in an ellipsis",
}


@dataclass(frozen=True)
class Threshold:
    """Inclusive bounds on one of the `COUNTS`, or on its ratio to the count named by `per`.

    A ratio with a zero denominator always passes.
    """

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def is_broken(self, counts: Column) -> Column:
        if unknown := {self.count, self.per or self.count} - set(COUNTS):
            raise ValueError(f"{self.name} names no count: {', '.join(unknown)}")
        value = try_divide(counts[self.count], counts[self.per] if self.per else lit(1))
        return coalesce(
            (value < lit(self.least)) | (value > lit(self.most)), lit(False)
        )


# Baseline for any corpus: reject texts that are too short to train on or mostly repetitive.
BASE_THRESHOLDS = (
    Threshold("too_short", "n_words", least=50),
    Threshold("repetitive", "n_repeat_words", per="n_words", most=0.5),
)
THRESHOLDS = (
    *BASE_THRESHOLDS,
    Threshold("too_long", "n_words", most=1_000_000),
    Threshold("odd_word_length", "word_chars", per="n_words", least=3, most=12),
    Threshold("many_symbols", "n_symbols", per="n_words", most=0.1),
    Threshold("many_exclamations", "n_exclamations", per="n_words", most=0.25),
    Threshold("few_stop_words", "n_stop_words", per="n_words", least=0.04),
    Threshold("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    Threshold("bullet_list", "n_bullet_lines", per="n_lines", most=0.9),
    Threshold("cut_off_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
    Threshold("short_lines", "n_words", per="n_lines", least=2),
)


def apply_quality_rules(
    documents: DataFrame,
    thresholds: Sequence[Threshold] = THRESHOLDS,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add the `COUNTS` columns, `failed_rules` and a `kept` flag, based on each full `text`.

    Runs in a single pass of built-in functions, without a shuffle. A null or empty text has
    all-zero counts, so it fails `too_short`. Bounds are inclusive, and each row is evaluated
    independently. The default thresholds suit prose in the languages of the default stop words.
    """
    df = documents.select(struct("*").alias("row"), document_text())
    df = compute_once(df, counts=_compute_counts(col("text"), stop_words))
    counts = col("counts")
    violations = [when(rule.is_broken(counts), rule.name) for rule in thresholds]
    failed_rules = array_compact(array(*violations).cast("array<string>"))
    count_columns = {name: counts[name] for name in COUNTS}
    return unpack_rows(
        df, **count_columns, failed_rules=failed_rules, kept=size(failed_rules) == 0
    )


def _compute_counts(text: Column, stop_words: Sequence[str]) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def build_counts_struct(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_exclamations": octet_length(text)
            - octet_length(replace(text, lit("!"))),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_forms))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": regexp_count(text, lit(r"(?md)^[ \t]*+[-*•·‣◦][ \t]")),
            "n_ellipsis_lines": size(F.filter(lines, _ends_in_ellipsis)),
        }
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    lines_with_words = F.filter(
        split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        split_words(text),
        lambda words: bind_once(
            lines_with_words, lambda lines: build_counts_struct(words, lines)
        ),
    )


def _ends_in_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by trigrams that occur more than once.

    Sorting the (trigram, position) pairs makes duplicates adjacent, in O(n log n) time.
    """

    def get_trigram(position: Column) -> Column:
        phrase = concat_ws(
            " ", words[position], words[position + 1], words[position + 2]
        )
        return struct(phrase.alias("phrase"), position.alias("place"))

    def find_repeated_positions(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            previous = get(trigrams, index - 1)
            following = get(trigrams, index + 1)
            return (trigram["phrase"] == previous["phrase"]) | (
                trigram["phrase"] == following["phrase"]
            )

        starts = F.filter(trigrams, is_duplicate)["place"]
        return flatten(
            transform(starts, lambda start: array(start, start + 1, start + 2))
        )

    trigrams = sort_array(transform(sequence(lit(0), size(words) - 3), get_trigram))
    num_repeated = size(array_distinct(bind_once(trigrams, find_repeated_positions)))
    return when(size(words) > 3, num_repeated).otherwise(0)
