"""Known licence phrases and the rules that identify a licence from them.

Patterns are Java regular expressions over normalised sentences, which are lower-case words
separated by single spaces. A version is a bare number without a trailing ".0".
"""

from typing import NamedTuple


class LicensePhrase(NamedTuple):
    """A known sentence or clause. Its identifier may end in ":$1" to include a captured version."""

    identifier: str
    pattern: str


class LicenseRule(NamedTuple):
    """Maps a pattern over phrase identifiers in angle brackets to a licence.

    Attributes:
        license: An SPDX identifier where the statement is precise enough for one.
        category: One of `CATEGORIES`.
    """

    license: str
    category: str
    sequence: str


# Ordered from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "non_commercial",
    "no_derivatives",
    "copyleft",
    "weak_copyleft",
    "permissive",
    "public_domain",
)

# Regex replacements, applied in order, that normalise a lower-cased sentence.
NORMALISATIONS = (
    (r"licenc", "licens"),
    (r"©|\(c\)", " copyright "),
    (r"(?<=\d)\+", " or later "),
    (r"(?<=gpl)v?(?=\d)|\b(?:version|ver|v)[. ]*(?=\d)", " "),
    (r"(?<=\d)\.0\b", ""),
    (r"[^\p{L}\d.]+|(?<!\d)\.|\.(?!\d)", " "),
    (r" +", " "),
)

# Prefilter: sentences with none of these keywords are skipped, so every alternative of every phrase
# must contain one, in each spelling that normalises to it. Keywords never span multiple words,
# since a line may wrap between them.
KEYWORDS = (
    *(
        "licen",
        "copyright",
        "©",
        "reserv",
        "réserv",
        "vorbehalten",
        "permission",
        "redistribut",
    ),
    *(
        "warrant",
        "under",
        "domain",
        "later",
        "advertising",
        "misrepresent",
        "creativecommons",
    ),
    *("(c)", "covered", "governed", "terms", "granted", "endorse"),
)

_GRANT_PATTERN = (
    r"(?<!not |never |no longer )\b(?:(?:licensed|released|distributed|published|available"
    r"|provided|offered|modify it) under|(?:governed|covered) by|subject to the terms of"
    r"|spdx license identifier)|^ ?license"
)


def _with_grant_prefix(name_pattern: str) -> str:
    """Build a pattern that matches a licence name after a grant phrase, ignoring mere mentions."""
    return rf"\b(?:{name_pattern})\b(?<=(?:{_GRANT_PATTERN}) .{{1,200}})"


def _gnu_phrases(identifier: str, name_pattern: str) -> tuple[LicensePhrase, ...]:
    version_prefix = (
        r"(?: license)?(?: as published by the free software foundation)?(?: either)?"
    )
    return (
        LicensePhrase(
            f"{identifier}:$1",
            _with_grant_prefix(rf"(?:{name_pattern}){version_prefix} ([123](?:\.1)?)"),
        ),
        LicensePhrase(identifier, _with_grant_prefix(name_pattern)),
    )


def _creative_commons_phrases(*terms: str) -> tuple[LicensePhrase, ...]:
    term_patterns = {
        "NC": "nc|non ?commercial",
        "SA": "sa|share ?alike",
        "ND": r"nd|no ?deriv\w*",
    }
    name = "(?:by|attribution)" + "".join(
        f" (?:{term_patterns[term]})" for term in terms
    )
    identifier = "_".join(["CC_BY", *terms])
    version = r"([1-4](?:\.5)?)"
    full_name = f"(?:cc|creative commons) {name}"
    return (
        LicensePhrase(
            f"{identifier}:$1", f"creativecommons org licenses {name} {version}"
        ),
        LicensePhrase(
            f"{identifier}:$1",
            _with_grant_prefix(f"{full_name}(?: license)? {version}"),
        ),
        LicensePhrase(identifier, _with_grant_prefix(full_name)),
    )


_CREATIVE_COMMONS = {
    ("NC", "ND"): "non_commercial",
    ("NC", "SA"): "non_commercial",
    ("NC",): "non_commercial",
    ("ND",): "no_derivatives",
    ("SA",): "copyleft",
    (): "permissive",
}

# Order matters: each phrase consumes the words it matches, so later phrases cannot match them.
LICENSE_PHRASES = (
    LicensePhrase(
        "MIT_PERMISSION", "is hereby granted free of charge to any person obtaining"
    ),
    LicensePhrase(
        "MIT_NOTICE",
        "above copyright notice and this permission notice .{0,40}be included",
    ),
    LicensePhrase(
        "BOOST_PERMISSION",
        "granted free of charge to any person or organization obtaining",
    ),
    LicensePhrase(
        "ISC_PERMISSION",
        "permission to use copy modify and(?: or)? distribute this software",
    ),
    LicensePhrase(
        "ISC_NOTICE",
        "above copyright notice and this permission notice appear in all copies",
    ),
    LicensePhrase(
        "BSD_PERMISSION",
        "redistribution and use in source and binary forms .{0,40}permitted",
    ),
    LicensePhrase(
        "BSD_SOURCE", "redistributions of source code must retain the above copyright"
    ),
    LicensePhrase(
        "BSD_BINARY",
        "redistributions in binary form must reproduce the above copyright",
    ),
    LicensePhrase(
        "BSD_ADVERTISING", "all advertising materials mentioning features or use"
    ),
    LicensePhrase(
        "BSD_ENDORSE",
        "be used to endorse or promote products derived from this software",
    ),
    LicensePhrase(
        "ZLIB_PERMISSION",
        "permission is granted to anyone to use this software for any",
    ),
    LicensePhrase(
        "ZLIB_ORIGIN", "the origin of this software must not be misrepresented"
    ),
    LicensePhrase(
        "UNLICENSE", "free and unencumbered software released into the public domain"
    ),
    LicensePhrase("AS_IS", r"provided .{0,80}\bas is\b.{0,60}warrant"),
    *_gnu_phrases("AGPL", "(?:gnu )?(?:affero general public license|agpl)"),
    *_gnu_phrases(
        "LGPL", "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)"
    ),
    *_gnu_phrases("GPL", "(?:gnu )?(?:general public license|gpl)"),
    LicensePhrase(
        "OR_LATER", r"(?<=> )or later\b|or (?:at your option )?any later version"
    ),
    LicensePhrase(
        "APACHE:$1",
        _with_grant_prefix(r"apache(?: software)?(?: license)? ([12](?:\.1)?)"),
    ),
    LicensePhrase("APACHE", _with_grant_prefix("apache(?: software)? license")),
    LicensePhrase(
        "MPL:$1", _with_grant_prefix(r"(?:mozilla public license|mpl) ([12](?:\.1)?)")
    ),
    LicensePhrase(
        "EPL:$1", _with_grant_prefix("(?:eclipse public license|epl) ([12])")
    ),
    LicensePhrase("BSD:$1", _with_grant_prefix("(?:bsd )?([234]) clause(?: bsd)?")),
    LicensePhrase("BSD", _with_grant_prefix("bsd(?: style)? license")),
    LicensePhrase(
        "MIT",
        _with_grant_prefix(
            "mit license|(?<=under |under the |identifier |license | or )mit"
        ),
    ),
    LicensePhrase("ISC", _with_grant_prefix("isc")),
    LicensePhrase("UNLICENSE", _with_grant_prefix("unlicense")),
    LicensePhrase("CC0", _with_grant_prefix("cc0|creative commons zero")),
    LicensePhrase("CC0", "creativecommons org publicdomain zero"),
    *(
        phrase
        for terms in _CREATIVE_COMMONS
        for phrase in _creative_commons_phrases(*terms)
    ),
    LicensePhrase(
        "PUBLIC_DOMAIN",
        r"(?<!not )\b(?:is|placed|released|dedicated) (?:in|into|to) the public domain",
    ),
    LicensePhrase(
        "RESERVED",
        "all rights reserved|alle rechte vorbehalten|tous droits réservés"
        "|todos los derechos reservados",
    ),
    LicensePhrase("COPYRIGHT", r"\bcopyright (?:copyright )?(?:19|20)\d\d\b"),
    LicensePhrase(
        "OTHER_LICENSE", rf"^(?=[^<]*$)(?=.*\blicense)(?=.*?(?:{_GRANT_PATTERN}) \w)"
    ),
)


def _versioned_rules(
    name: str, category: str, identifier: str, then: str = "", suffix: str = ""
) -> list[LicenseRule]:
    return [
        LicenseRule(f"{name}-$1.0{suffix}", category, rf"<{identifier}:(\d)>{then}"),
        LicenseRule(f"{name}-$1{suffix}", category, rf"<{identifier}:(\d\.\d)>{then}"),
    ]


def _gnu_rules(name: str, category: str) -> list[LicenseRule]:
    return [
        *_versioned_rules(name, category, name, then="<OR_LATER>", suffix="-or-later"),
        *_versioned_rules(name, category, name, suffix="-only"),
        LicenseRule(name, category, f"<{name}>"),
    ]


def _creative_commons_rules(terms: tuple[str, ...], category: str) -> list[LicenseRule]:
    name = "-".join(["CC-BY", *terms])
    identifier = "_".join(["CC_BY", *terms])
    return [
        *_versioned_rules(name, category, identifier),
        LicenseRule(name, category, f"<{identifier}>"),
    ]


_BSD = "<BSD_PERMISSION><BSD_SOURCE><BSD_BINARY>"

# Order matters: each rule consumes the identifiers it matches, so later rules cannot match them.
RULES = (
    LicenseRule("BSD-4-Clause", "permissive", f"{_BSD}<BSD_ADVERTISING><BSD_ENDORSE>"),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD}<BSD_ENDORSE>"),
    LicenseRule("BSD-2-Clause", "permissive", _BSD),
    LicenseRule("BSD-$1-Clause", "permissive", r"<BSD:(\d)>"),
    LicenseRule("BSD", "permissive", "<BSD>"),
    LicenseRule("MIT", "permissive", "<MIT_PERMISSION><MIT_NOTICE>|<MIT>"),
    LicenseRule("MIT-0", "permissive", "<MIT_PERMISSION><AS_IS>"),
    LicenseRule("ISC", "permissive", "<ISC_PERMISSION><ISC_NOTICE>|<ISC>"),
    LicenseRule("0BSD", "permissive", "<ISC_PERMISSION><AS_IS>"),
    LicenseRule("BSL-1.0", "permissive", "<BOOST_PERMISSION>"),
    LicenseRule("Zlib", "permissive", "<ZLIB_PERMISSION><ZLIB_ORIGIN>"),
    *_versioned_rules("Apache", "permissive", "APACHE"),
    LicenseRule("Apache", "permissive", "<APACHE>"),
    *_gnu_rules("AGPL", "copyleft"),
    *_gnu_rules("LGPL", "weak_copyleft"),
    *_gnu_rules("GPL", "copyleft"),
    *_versioned_rules("MPL", "weak_copyleft", "MPL"),
    *_versioned_rules("EPL", "weak_copyleft", "EPL"),
    *(
        rule
        for item in _CREATIVE_COMMONS.items()
        for rule in _creative_commons_rules(*item)
    ),
    LicenseRule("CC0-1.0", "public_domain", "<CC0>"),
    LicenseRule("Unlicense", "public_domain", "<UNLICENSE>"),
    LicenseRule("LicenseRef-Public-Domain", "public_domain", "<PUBLIC_DOMAIN>"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", "<RESERVED>"),
)
