"""Default sentence patterns and matching rules for license detection."""

# Patterns run on normalized sentences: lowercase words and version numbers separated by single
# spaces, with no trailing ".0" and no "version" or "v" before a number.
_GRANT_PATTERN = (
    r"(?:(?<!\bnot |\bnever |\bno longer )"
    r"\b(?:(?:licensed|released|distributed|available|published|provided|modify it)(?: to you)?"
    r" under|(?:covered|governed) by)(?: the terms(?: and conditions)? of)?(?: either)?"
    r"|^license|\bspdx license identifier)(?: the| an?)?"
)
_GNU_TEMPLATE = r"(?:gnu )?{}(?: license)?(?: as published by the free software foundation)?(?: either)? ?"
_GPL_PATTERN = _GNU_TEMPLATE.format("(?:general public|gpl)")
_LGPL_PATTERN = _GNU_TEMPLATE.format("(?:(?:lesser|library) general public|lgpl)")
_AGPL_PATTERN = _GNU_TEMPLATE.format("(?:affero general public|agpl)")
_OR_LATER_PATTERN = r"(?: of the license)? or(?: at your option)?(?: any)? later"
# Avoids false positives where an abbreviation refers to an institution or library, not a license.
_LICENSE_LOOKAHEAD = "(?= license| or | and | see |$)"
_CC_BY_PATTERN = "(?:cc by|creative commons attribution)"
_NC = " (?:nc|non ?commercial)"
_SA = " (?:sa|share ?alike)"
_ND = " (?:nd|no ?deriv(?:ative)?s)"

# License name patterns keyed by SPDX identifier. More specific patterns come first.
_LICENSE_NAME_PATTERNS = {
    "Apache-2.0": "apache(?: software)?(?: license)? 2",
    "MIT-0": "mit (?:0|no attribution)",
    "MIT": f"(?:mit|expat){_LICENSE_LOOKAHEAD}",
    "BSD-2-Clause": "(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "BSD-3-Clause": "(?:bsd 3 clause|3 clause bsd|(?:new|revised|modified) bsd)",
    "ISC": f"isc{_LICENSE_LOOKAHEAD}",
    "Zlib": f"zlib{_LICENSE_LOOKAHEAD}",
    "BSL-1.0": "(?:boost software license|bsl) 1",
    "MPL-1.1": r"(?:mozilla public license|mpl) 1\.1",
    "MPL-2.0": "(?:mozilla public license|mpl) 2",
    "EPL-1.0": "(?:eclipse public license|epl) 1",
    "EPL-2.0": "(?:eclipse public license|epl) 2",
    "Unlicense": "unlicense",
    "CC0-1.0": "(?:cc0|creative commons (?:zero|cc0))",
    **{
        f"{family}-{version}-{scope}": pattern
        + version.removesuffix(".0").replace(".", r"\.")
        + suffix
        for family, pattern, versions in [
            ("GPL", _GPL_PATTERN, ("2.0", "3.0")),
            ("LGPL", _LGPL_PATTERN, ("2.0", "2.1", "3.0")),
            ("AGPL", _AGPL_PATTERN, ("3.0",)),
        ]
        for version in versions
        for scope, suffix in [("or-later", _OR_LATER_PATTERN), ("only", "")]
    },
    **{
        f"CC-BY{terms}-{version}.0": f"{_CC_BY_PATTERN}{pattern} {version}"
        for terms, pattern in [
            ("", ""),
            ("-SA", _SA),
            ("-ND", _ND),
            ("-NC", _NC),
            ("-NC-SA", _NC + _SA),
            ("-NC-ND", _NC + _ND),
        ]
        for version in (3, 4)
    },
}

# Capture every license a sentence grants: the one after the grant phrase and any listed after it.
_CONTINUATION_PATTERN = (
    r"\G(?!^)(?: only)?(?: licenses?)?(?: and)?(?: or)?(?: at your option)?"
    "(?: under)?(?: the terms of)?(?: the| an?)?"
)
GRANTED_LICENSE_PATTERN = rf"(?:{_GRANT_PATTERN}|{_CONTINUATION_PATTERN}) ({'|'.join(_LICENSE_NAME_PATTERNS.values())})(?!\S)"

# Each sentence is assigned the ID of the first matching pattern. Sentences from license texts are
# recognized by their distinctive wording.
SENTENCE_PATTERNS = {
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy of",
    "MitCondition": "copyright notice and this permission notice .{0,40}shall be included in all",
    "MitDisclaimer": "software is provided as is without warranty of any kind",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "IscGrant": "permission to use copy modify and(?: or)? distribute this software for any purpose"
    " with or without fee is hereby granted provided that",
    "IscDisclaimer": "software is provided as is and .{1,60} disclaims? all warranties",
    "UnlicenseGrant": "free and unencumbered software released into the public domain",
    "MplHeader": r"source code form is subject to the terms of the mozilla public license 2(?!\S)",
    **{
        f"Under:{spdx_id}": rf"{_GRANT_PATTERN} {pattern}(?!\S)"
        for spdx_id, pattern in _LICENSE_NAME_PATTERNS.items()
    },
    "ApacheLocation": "you may obtain a copy of the license at",
    "ApacheDisclaimer": "distributed under the license is distributed on an as is basis",
    "GnuDisclaimer": "distributed in the hope that it will be useful but without any warranty",
    "GnuDetails": "see the gnu .{0,10}general public license for more details",
    "GnuCopy": "you should have received a copy of the gnu",
    "NoLiability": "in no event shall .{1,120} be liable for any",
    "PublicDomain": r"(?<!\bnot )\b(?:released|placed|dedicated|is) (?:in|into|to)"
    " the public domain",
    "AllRightsReserved": r"\ball rights reserved\b",
    "Copyright": "^(?:copyright )+(?:c )?[0-9]{4}",
}

# A rule matches when its sentence IDs appear consecutively. Rules are applied in order and consume
# the sentences they match, so a longer license is not also reported as a shorter one.
_BSD_CLAUSES = ("BsdGrant", "BsdSource", "BsdBinary")
LICENSE_RULES = (
    ("BSD-4-Clause", (*_BSD_CLAUSES, "BsdAdvertising", "BsdEndorsement")),
    ("BSD-3-Clause", (*_BSD_CLAUSES, "BsdEndorsement")),
    ("BSD-2-Clause", _BSD_CLAUSES),
    ("MIT", ("MitGrant", "MitCondition")),
    ("MIT-0", ("MitGrant", "MitDisclaimer")),
    ("ISC", ("IscGrant", "IscDisclaimer")),
    ("Unlicense", ("UnlicenseGrant",)),
    ("MPL-2.0", ("MplHeader",)),
    *((spdx_id, (f"Under:{spdx_id}",)) for spdx_id in _LICENSE_NAME_PATTERNS),
    ("LicenseRef-Public-Domain", ("PublicDomain",)),
    ("LicenseRef-All-Rights-Reserved", ("AllRightsReserved",)),
)

# IDs of sentences that start a notice. They are treated as part of the following license, if any.
PREAMBLE_IDS = ("Copyright", "AllRightsReserved")

# Word prefixes that mark a sentence as legal text, even if it matches no pattern.
LEGAL_KEYWORDS = (
    "licen",
    "copyright",
    "©",
    "permission",
    "warrant",
    "liable",
    "redistribut",
)
# Common-word prefixes for prefiltering. Every catalog sentence has one of these or a legal keyword.
CUE_KEYWORDS = (
    "rights",
    "software",
    "domain",
    "released",
    "distributed",
    "available",
    "published",
    "provided",
    "covered",
    "governed",
    "modify",
)
