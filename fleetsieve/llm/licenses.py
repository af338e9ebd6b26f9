"""Sentence-level licence detection using only built-in Spark functions.

See German et al., "A sentence-matching method for automatic license identification of source code
files", ASE 2010.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from fleetsieve.llm.frames import bind_once, document_text, unpack_rows
from fleetsieve.llm.license_rules import (
    CATEGORIES,
    KEYWORDS,
    NORMALISATIONS,
    RULES,
    LICENSE_PHRASES,
    LicenseRule,
    LicensePhrase,
)
from fleetsieve.operators.projection import compute_once

# A single newline does not end a sentence, since licence texts are hard-wrapped.
_SENTENCE_END = r"[.!?](?<!\bv\.|\bver\.|[!?][!?])\s|\n[ \t\r#*/;-]*+\n"


def scan_licenses(
    documents: DataFrame,
    wordings: Sequence[LicensePhrase] = LICENSE_PHRASES,
    rules: Sequence[LicenseRule] = RULES,
    keywords: Sequence[str] = KEYWORDS,
) -> DataFrame:
    """Detect licences in the full `text` of each document, without a shuffle.

    Sentences are normalised and mapped to the identifiers of the phrases in `wordings`. The
    identifier sequence is then matched against `rules` in order. Matching ignores case,
    punctuation, comment markers and line wrapping. The added columns are:

    - `license_sentences`: the phrase identifiers, in order of appearance.
    - `licenses`: the distinct licences, in order of appearance.
    - `license`: the most restrictive licence, with ties broken by first occurrence. It is
      "UNKNOWN" if there are licence sentences but no rule matches, and null if there are none.
    - `license_category`: its category, or "unknown" or "none". A null or empty text has "none".

    "All rights reserved" between a copyright line and a licence is treated as part of that licence.

    Args:
        keywords: Lower-case substrings used to prefilter sentences. Every sentence that a phrase
            should match must contain at least one.
    """
    df = documents.select(struct("*").alias("row"), document_text())
    df = compute_once(
        df, identifiers=_extract_identifiers(col("text"), wordings, keywords)
    )
    df = compute_once(df, matches=_match_rules(col("identifiers"), rules))

    ranked_matches = transform(
        "matches",
        lambda match, position: struct(
            array_position(lit(list(CATEGORIES)), match["category"]).alias("rank"),
            position.alias("place"),
            match.alias("match"),
        ),
    )
    most_restrictive = array_min(ranked_matches)["match"]
    is_unknown = size(array_except("identifiers", lit(["COPYRIGHT", "OR_LATER"]))) > 0
    return unpack_rows(
        df,
        license=coalesce(most_restrictive["license"], when(is_unknown, "UNKNOWN")),
        license_category=coalesce(
            most_restrictive["category"], when(is_unknown, "unknown").otherwise("none")
        ),
        licenses=array_distinct(col("matches.license")),
        license_sentences=col("identifiers"),
    )


def _extract_identifiers(
    text: Column, wordings: Sequence[LicensePhrase], keywords: Sequence[str]
) -> Column:
    def has_keyword(lower_text: Column) -> Column:
        return exists(lit(list(keywords)), lambda keyword: lower_text.contains(keyword))

    def extract_from_sentence(sentence: Column) -> Column:
        replacements = [
            (phrase.pattern, f"<{phrase.identifier}>") for phrase in wordings
        ]
        tagged = _replace_all(sentence, [*NORMALISATIONS, *replacements])
        return regexp_extract_all(tagged, lit("<([^>]+)>"))

    def extract_from_text(lower_text: Column) -> Column:
        sentences = F.filter(split(lower_text, _SENTENCE_END), has_keyword)
        identifiers = flatten(transform(sentences, extract_from_sentence))
        return when(has_keyword(lower_text), identifiers).otherwise(array())

    return bind_once(lower(text), extract_from_text)


def _match_rules(identifiers: Column, rules: Sequence[LicenseRule]) -> Column:
    """Replace each rule's matches with a label and parse these into (category, license) structs."""
    sequence = concat(lit("<"), array_join(identifiers, "><"), lit(">"))
    replacements = [
        (
            f"(?:<COPYRIGHT><RESERVED>)*+(?:{rule.sequence})",
            f"[{rule.category} {rule.license}]",
        )
        for rule in rules
    ]
    matches = transform(
        regexp_extract_all(_replace_all(sequence, replacements), lit(r"\[([^\]]+)\]")),
        lambda label: struct(
            regexp_extract(label, r"^\S+", 0).alias("category"),
            regexp_extract(label, " (.*)", 1).alias("license"),
        ),
    )
    return when(size(identifiers) > 0, matches).otherwise(array())


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    return reduce(
        lambda result, pair: regexp_replace(result, *pair), replacements, text
    )
