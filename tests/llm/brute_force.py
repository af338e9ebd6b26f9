"""Brute-force reference implementations of the corpus operators, over (ID, text) tuples."""

from collections import Counter
from itertools import combinations

import xxhash

from tests.llm.corpora import words_in


def find_duplicate_positions(sequences, window):
    """For each (ID, sequence), return the positions in windows that also occur under a smaller ID."""
    min_ids = {}
    for doc_id, tokens in sorted(
        (row for row in sequences if row[0] is not None), reverse=True
    ):
        min_ids.update(
            {tokens[i : i + window]: doc_id for i in range(len(tokens) - window + 1)}
        )
    return [
        {
            position
            for i in range(len(tokens) - window + 1)
            if doc_id is not None and min_ids[tokens[i : i + window]] < doc_id
            for position in range(i, i + window)
        }
        for doc_id, tokens in sequences
    ]


def without(tokens, positions):
    return [token for position, token in enumerate(tokens) if position not in positions]


def simhash(text, shingle_words=3):
    words = [word.encode().lower() for word in words_in(text)]
    starts = range(max(len(words) - shingle_words + 1, min(len(words), 1)))
    shingles = [b" ".join(words[i : i + shingle_words]) for i in starts]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def find_component_min_ids(ids, edges):
    """Return the minimum ID in each row's connected component. Edges are pairs of row indices."""
    components = [{i} for i in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min((ids[n] for n in nodes if ids[n] is not None), default=None)
        for nodes in components
    ]


def find_near_duplicate_pairs(fingerprints, max_distance):
    return [
        (left, right)
        for left, right in combinations(range(len(fingerprints)), 2)
        if ((fingerprints[left] ^ fingerprints[right]) % 2**64).bit_count()
        <= max_distance
    ]


def compute_quality_counts(text):
    words = words_in(text)
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    lines = [line for line in (text or "").split("\n") if words_in(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    }
