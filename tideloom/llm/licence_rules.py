"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

A sentence pattern is a regular expression over a normalised sentence: lowercase, single spaces between words, no
punctuation except dots in version numbers, "licence" spelled "license", and no "v" or "version" before version numbers.
Non-ASCII letters are treated as punctuation.
A rule is a regular expression over a document's sentence identifiers, each written as <identifier>.
"""

from dataclasses import dataclass
from typing import NamedTuple

# Licence categories, ordered from least to most restrictive for corpus use.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
)


class LicenceRule(NamedTuple):
    """Maps a sentence sequence to a licence. ``licence`` is an SPDX identifier where one exists."""

    licence: str
    category: str
    sequence: str


@dataclass(frozen=True)
class LicenceCatalogue:
    """Licence patterns and rules. ``cues`` prefilters sentences; rules run in order and consume their matches."""

    cues: str
    sentences: dict[str, str]
    rules: tuple[LicenceRule, ...]


_GRANT_PATTERN = (
    "(?<!not )(?<!not be )(?<!never )(?<!n t )(?<!no longer )(?<!other software that is )"
    "(?:(?:licensed|released|distributed|published|available|provided|offered|shared|modified"
    "|modify (?:it|this [a-z]+)) under"
    "|(?:governed|covered) by|subject to|spdx license identifier|^license)(?: [a-z0-9.]+){0,12}?"
)
_CC_PATTERN = "(?:cc by|creative commons (?:by|attribution))"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv[a-z]*)"
_PUBLISHER_PATTERN = (
    "(?: [al]?gpl)?(?: as published by the free software foundation)?(?: either)?"
)
_GPL_PATTERN = f"(?:gpl|(?<!lesser )(?<!library )(?<!affero )general public license){_PUBLISHER_PATTERN}"
_LGPL_PATTERN = (
    f"(?:lgpl|(?:lesser|library) general public license){_PUBLISHER_PATTERN}"
)

# Licences that can be granted by name in a single sentence, mapped to (category, name pattern).
_NAMED_LICENCES = {
    "AGPL-3.0": ("copyleft", "(?:agpl|affero general public license)"),
    "LGPL-3.0": ("copyleft", f"{_LGPL_PATTERN} 3"),
    "LGPL-2.1": ("copyleft", rf"{_LGPL_PATTERN} 2\.1"),
    "LGPL-2.0": ("copyleft", rf"{_LGPL_PATTERN} 2(?!\.1)"),
    "GPL-3.0": ("copyleft", f"{_GPL_PATTERN} 3"),
    "GPL-2.0": ("copyleft", f"{_GPL_PATTERN} 2"),
    "GPL-1.0": ("copyleft", f"{_GPL_PATTERN} 1"),
    "MPL-2.0": ("copyleft", "(?:mpl|mozilla public license) 2"),
    "MPL-1.1": ("copyleft", r"(?:mpl|mozilla public license) 1\.1"),
    "EPL-2.0": ("copyleft", "(?:epl|eclipse public license) 2"),
    "EPL-1.0": ("copyleft", "(?:epl|eclipse public license) 1"),
    "CDDL": ("copyleft", "(?:cddl|common development and distribution license)"),
    "EUPL": ("copyleft", "(?:eupl|european union public license)"),
    "ODbL-1.0": ("copyleft", "(?:odbl|open database license)"),
    "OFL": ("copyleft", "(?:ofl|open font license)"),
    "GFDL": ("copyleft", "(?:gfdl|free documentation license)"),
    "Apache-2.0": ("permissive", "apache(?: software)?(?: license)? 2"),
    "MIT": ("permissive", "(?:(?<! at )mit(?= license| or | and |$)|expat license)"),
    "BSD-3-Clause": (
        "permissive",
        "(?:bsd 3 clause|(?:3 clause|new|modified|revised) bsd)",
    ),
    "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|(?:2 clause|simplified) bsd)"),
    "0BSD": ("permissive", "(?:0bsd|zero clause bsd)"),
    "ISC": ("permissive", "isc"),
    "PSF-2.0": ("permissive", "(?:psf|python software foundation license)"),
    "Artistic": ("permissive", "artistic (?:license|[12])"),
    "BSL-1.0": ("permissive", r"(?:boost software license|bsl 1\.0)"),
    "Zlib": ("permissive", "zlib"),
    "CC0-1.0": ("public_domain", "(?:cc0|creative commons zero)"),
    "Unlicense": ("public_domain", "unlicense"),
}
_CC_TERMS = {
    "-NC-ND": ("non_commercial", f" {_NC} {_ND}"),
    "-NC-SA": ("non_commercial", f" {_NC} {_SA}"),
    "-NC": ("non_commercial", f" {_NC}(?! {_ND}| {_SA})"),
    "-ND": ("no_derivatives", f" {_ND}"),
    "-SA": ("copyleft", f" {_SA}"),
    "": ("permissive", f"(?! {_NC}| {_ND}| {_SA})"),
}
_NAMED_LICENCES |= {
    f"CC-BY{terms}{version}": (
        category,
        f"{_CC_PATTERN}{terms_pattern}{version_pattern}",
    )
    for terms, (category, terms_pattern) in _CC_TERMS.items()
    for version, version_pattern in (
        ("-4.0", " 4"),
        ("-3.0", " 3"),
        ("", r"\b(?! [34])"),
    )
}

# Key phrases that identify sentences in full licence texts and standard headers.
_SENTENCE_PATTERNS = {
    "copyright": r"copyright (?:c )?\d{4}",
    "rights_reserved": "all rights reserved|alle rechte vorbehalten|todos los derechos reservados|tous droits r serv s",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_condition": "this permission notice (?:including the next paragraph )?shall be included in all copies",
    "isc_grant": "to use copy modify and (?:or )?distribute this software for any purpose with or without fee",
    "isc_condition": "provided that the above copyright notice and this permission notice appear in all copies",
    "hpnd_grant": "distribute this software and its documentation for any purpose and without fee is hereby granted",
    "boost_grant": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain",
    "bsd_binary": "redistributions in binary form must reproduce",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "unlicense_grant": "this is free and unencumbered software released into the public domain",
    "dedication": "(?<!not )(?:released|dedicated|placed|work is) (?:in|into|to) the public domain",
    "apache_title": r"apache license 2\.0 january 2004",
    "agpl_3_title": "gnu affero general public license 3 19 november 2007",
    "lgpl_3_title": "gnu lesser general public license 3 29 june 2007",
    "lgpl_2_1_title": r"gnu lesser general public license 2\.1 february 1999",
    "lgpl_2_title": "gnu library general public license 2 june 1991",
    "gpl_3_title": "gnu general public license 3 29 june 2007",
    "gpl_2_title": "gnu general public license 2 june 1991",
    "gpl_1_title": "gnu general public license 1 february 1989",
    "end_of_terms": "end of terms and conditions",
    "gfdl_title": r"gnu free documentation license 1\.\d (?:\d )?(?:march|november) 200\d",
    "gfdl_addendum": "how to use this license for your documents",
    "artistic_title": r"^the artistic license(?: [12]\.0)?$",
    "psf_title": "^python software foundation license 2$",
    "psf_acceptance": "otherwise using python licensee agrees to be bound",
    "as_is": "(?:software is provided|distributed on an)(?: [a-z]+){0,8} as is",
    "no_warranty": "without any warranty",
}

# Matches any sentence that has not been consumed by a rule and is not the title of another licence.
_CLAUSE_PATTERN = r"(?:<(?!=|\w+_title>)[^>]+>)"


def _full_text_pattern(title_id: str, closing_id: str = "end_of_terms") -> str:
    """Build a pattern matching a licence title and, if its closing sentence follows, the clauses between them.

    Those clauses name other licences without granting them. All these texts have under 300 sentences, hence the limit.
    """
    return f"<{title_id}>(?:{_CLAUSE_PATTERN}{{0,300}}?<{closing_id}>)?"


DEFAULT_CATALOGUE = LicenceCatalogue(
    cues="(?<![a-z])(?:licen[sc]e|copyright|reserved|permi|redistribut|warrant|domain|software|under|governed"
    "|covered|subject|distributed|end of terms|rechte|derechos|droits)",
    sentences=_SENTENCE_PATTERNS
    | {
        f"grants_{name}": f"{_GRANT_PATTERN} {name_pattern}"
        for name, (_, name_pattern) in _NAMED_LICENCES.items()
    }
    | {
        "some_gpl": f"{_GRANT_PATTERN} (?>{_GPL_PATTERN})(?! [123]\\b)",
        "some_lgpl": f"{_GRANT_PATTERN} (?>{_LGPL_PATTERN})(?! [23]\\b)",
    }
    | {
        "some_apache": f"{_GRANT_PATTERN} apache license$",
        "some_bsd": f"{_GRANT_PATTERN} (?:a|the) bsd(?: style)? license",
    },
    rules=(
        LicenceRule("Apache-2.0", "permissive", _full_text_pattern("apache_title")),
        LicenceRule("AGPL-3.0", "copyleft", _full_text_pattern("agpl_3_title")),
        LicenceRule("LGPL-3.0", "copyleft", "<lgpl_3_title>"),
        LicenceRule("LGPL-2.1", "copyleft", _full_text_pattern("lgpl_2_1_title")),
        LicenceRule("LGPL-2.0", "copyleft", _full_text_pattern("lgpl_2_title")),
        LicenceRule("GPL-3.0", "copyleft", _full_text_pattern("gpl_3_title")),
        LicenceRule("GPL-2.0", "copyleft", _full_text_pattern("gpl_2_title")),
        LicenceRule("GPL-1.0", "copyleft", _full_text_pattern("gpl_1_title")),
        LicenceRule(
            "GFDL", "copyleft", _full_text_pattern("gfdl_title", "gfdl_addendum")
        ),
        LicenceRule(
            "Python-2.0",
            "permissive",
            f"<psf_title>{_CLAUSE_PATTERN}{{0,100}}?<hpnd_grant>",
        ),
        LicenceRule(
            "PSF-2.0", "permissive", _full_text_pattern("psf_title", "psf_acceptance")
        ),
        LicenceRule("Artistic", "permissive", "<artistic_title>"),
        LicenceRule(
            "MPL-1.1",
            "copyleft",
            "<grants_MPL-1.1>(?:<unknown>|<as_is>|<copyright>){0,10}<rights_reserved>",
        ),
        LicenceRule(
            "BSD-4-Clause",
            "permissive",
            "<bsd_grant><bsd_source><bsd_binary><bsd_advertising><bsd_endorsement>",
        ),
        LicenceRule(
            "BSD-3-Clause",
            "permissive",
            "<bsd_grant><bsd_source><bsd_binary><bsd_endorsement>",
        ),
        LicenceRule(
            "BSD-2-Clause", "permissive", "<bsd_grant><bsd_source><bsd_binary>"
        ),
        LicenceRule("MIT", "permissive", "<mit_grant><mit_condition>"),
        LicenceRule("MIT-0", "permissive", "<mit_grant><as_is>"),
        LicenceRule("ISC", "permissive", "<isc_grant><isc_condition>"),
        LicenceRule("0BSD", "permissive", "<isc_grant><as_is>"),
        LicenceRule("ISC", "permissive", "<isc_grant>"),
        LicenceRule("HPND", "permissive", "<hpnd_grant>"),
        LicenceRule("BSL-1.0", "permissive", "<boost_grant>"),
        LicenceRule("Zlib", "permissive", "<zlib_grant><zlib_origin>"),
        LicenceRule("Unlicense", "public_domain", "<unlicense_grant><dedication>"),
        *(
            LicenceRule(name, category, f"<grants_{name}>")
            for name, (category, _) in _NAMED_LICENCES.items()
        ),
        LicenceRule("LGPL", "copyleft", "<some_lgpl>"),
        LicenceRule("GPL", "copyleft", "<some_gpl>"),
        LicenceRule("Apache", "permissive", "<some_apache>"),
        LicenceRule("BSD", "permissive", "<some_bsd>"),
        LicenceRule("Public-Domain", "public_domain", "<dedication>"),
        # Ignore "all rights reserved" directly before a licence grant, where it is only boilerplate.
        LicenceRule(
            "All-Rights-Reserved",
            "reserved",
            "<rights_reserved>(?!(?:<copyright>|<rights_reserved>)*<=)",
        ),
    ),
)
