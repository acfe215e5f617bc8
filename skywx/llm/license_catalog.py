"""Sentence patterns for licence texts and notices, and rules that map pattern sequences to licences.

Patterns are matched against normalised sentences: lowercased, with the spelling "license", version numbers simplified
("v2.0" and "version 2" both become "2"), and each run of non-alphanumeric characters collapsed to one space.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    PUBLIC_DOMAIN,
    PERMISSIVE,
    WEAK_COPYLEFT,
    COPYLEFT,
    RESTRICTED,
    PROPRIETARY,
) = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "proprietary",
)


class LicenseRule(NamedTuple):
    """A licence and the ordered sequence of sentence patterns that identifies it."""

    license: str
    category: str
    sentences: tuple[str, ...]


class LicenseCatalog(NamedTuple):
    """Keywords, sentence patterns and rules for licence detection.

    Every known sentence contains one of ``keywords``. Rules are applied in order and consume the sentences they match.
    """

    keywords: tuple[str, ...]
    sentences: dict[str, str]
    rules: tuple[LicenseRule, ...]


_GNU_PUBLISHER = "(?: as published by the free software foundation)?(?: either)?"
_CC_BY = "(?:cc by|creative commons attribution)"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv(?:ative)?s)"

# Maps each SPDX identifier to its category and a regex for the licence's name in a notice.
_NAMED_LICENSES = {
    "CC0-1.0": (PUBLIC_DOMAIN, "cc0|creative commons zero"),
    "Unlicense": (PUBLIC_DOMAIN, "unlicense"),
    "MIT": (PERMISSIVE, "mit"),
    "ISC": (PERMISSIVE, "isc"),
    "Apache-2.0": (PERMISSIVE, "apache (?:software )?(?:license )?2"),
    "BSD-2-Clause": (PERMISSIVE, "bsd 2 clause|(?:2 clause|simplified) bsd"),
    "BSD-3-Clause": (PERMISSIVE, "bsd 3 clause|(?:3 clause|new|modified) bsd"),
    "MPL-2.0": (WEAK_COPYLEFT, "(?:mozilla public license|mpl) 2"),
    "EPL-2.0": (WEAK_COPYLEFT, "(?:eclipse public license|epl) 2"),
    "LGPL-2.1": (
        WEAK_COPYLEFT,
        f"(?:gnu )?(?:lesser general public license|lgpl){_GNU_PUBLISHER} 2 1",
    ),
    "LGPL-3.0": (
        WEAK_COPYLEFT,
        f"(?:gnu )?(?:lesser general public license|lgpl){_GNU_PUBLISHER} 3",
    ),
    "GPL-2.0": (COPYLEFT, f"(?:gnu )?(?:general public license|gpl){_GNU_PUBLISHER} 2"),
    "GPL-3.0": (COPYLEFT, f"(?:gnu )?(?:general public license|gpl){_GNU_PUBLISHER} 3"),
    "AGPL-3.0": (
        COPYLEFT,
        f"(?:gnu )?(?:affero general public license|agpl){_GNU_PUBLISHER} 3",
    ),
    **{
        f"CC-{terms}-{version}.0": (category, f"{pattern} {version}")
        for terms, category, pattern in (
            ("BY", PERMISSIVE, _CC_BY),
            ("BY-SA", COPYLEFT, f"{_CC_BY} {_SA}"),
            ("BY-ND", RESTRICTED, f"{_CC_BY} {_ND}"),
            ("BY-NC", RESTRICTED, f"{_CC_BY} {_NC}"),
            ("BY-NC-SA", RESTRICTED, f"{_CC_BY} {_NC} {_SA}"),
            ("BY-NC-ND", RESTRICTED, f"{_CC_BY} {_NC} {_ND}"),
        )
        for version in (3, 4)
    },
}
# Matches the phrase that precedes the licence name in a notice, unless it is negated.
_GRANT = (
    "(?<!not |not be |never |no longer |n t )"
    "(?:(?:licensed|released|distributed|published|available|provided|modify it) under|subject to|governed by"
    "|spdx license identifier|^license)(?: the terms(?: and conditions)? of)?(?: the| an?)?"
)

# Distinctive phrases from the full texts of short licences, which do not include the licence name.
_CLAUSES = {
    "rights_reserved": "all rights reserved",
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit_condition": "this permission notice shall be included in all copies or substantial portions",
    "isc_grant": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "isc_condition": "this permission notice appear in all copies",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose including commercial",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "unlicense_release": "this is free and unencumbered software released into the public domain",
    "unlicense_grant": "anyone is free to copy modify publish use compile sell or distribute this software",
    "apache_title": "apache license 2 january 2004",
    "gpl2_title": "gnu general public license 2 june 1991",
    "gpl3_title": "gnu general public license 3 29 june 2007",
    "verbatim_copies": "everyone is permitted to copy and distribute verbatim copies of this license document",
}
_BSD = ("bsd_grant", "bsd_source", "bsd_binary")
_GRANTING_RULES = (
    LicenseRule(
        "BSD-4-Clause", PERMISSIVE, (*_BSD, "bsd_advertising", "bsd_endorsement")
    ),
    LicenseRule("BSD-3-Clause", PERMISSIVE, (*_BSD, "bsd_endorsement")),
    LicenseRule("BSD-2-Clause", PERMISSIVE, _BSD),
    LicenseRule("MIT", PERMISSIVE, ("mit_grant", "mit_condition")),
    LicenseRule("ISC", PERMISSIVE, ("isc_grant", "isc_condition")),
    LicenseRule("0BSD", PERMISSIVE, ("isc_grant",)),
    LicenseRule("Zlib", PERMISSIVE, ("zlib_grant", "zlib_origin")),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, ("unlicense_release", "unlicense_grant")),
    LicenseRule("Apache-2.0", PERMISSIVE, ("apache_title",)),
    LicenseRule("GPL-2.0", COPYLEFT, ("gpl2_title", "verbatim_copies")),
    LicenseRule("GPL-3.0", COPYLEFT, ("gpl3_title", "verbatim_copies")),
    *(
        LicenseRule(spdx_id, category, (f"notice:{spdx_id}",))
        for spdx_id, (category, _) in _NAMED_LICENSES.items()
    ),
)

DEFAULT_CATALOG = LicenseCatalog(
    keywords=("licen", "right", "permi", "software", "under", "subject", "governed"),
    sentences={
        **_CLAUSES,
        **{
            f"notice:{spdx_id}": f"{_GRANT} (?:{pattern})"
            for spdx_id, (_, pattern) in _NAMED_LICENSES.items()
        },
    },
    rules=(
        # "All rights reserved" conventionally precedes a full licence text, where it does not imply proprietary terms.
        *(
            r._replace(sentences=("rights_reserved", *r.sentences))
            for r in _GRANTING_RULES
            if len(r.sentences) > 1
        ),
        *_GRANTING_RULES,
        LicenseRule("All-Rights-Reserved", PROPRIETARY, ("rights_reserved",)),
    ),
)
