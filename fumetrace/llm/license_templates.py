"""License names and standard notices used as templates by the license scanner."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a license. Each key phrase is part of that text and must match verbatim."""

    label: str
    wording: str
    key_phrases: tuple[str, ...]


def exact_template(label: str, wording: str) -> LicenseTemplate:
    """Create a template that requires an exact match."""
    return LicenseTemplate(label, wording, (wording,))


# Standard names of the four most common license families.
FAMILY_NAMES = (
    exact_template("gpl", "gnu general public license"),
    exact_template("apache", "apache license"),
    exact_template("cc-by", "cc by"),
    exact_template("mit", "mit license"),
)

# Names of other licenses.
OTHER_NAMES = (
    exact_template("agpl", "gnu affero general public license"),
    exact_template("all-rights-reserved", "all rights reserved"),
    exact_template("bsd", "bsd license"),
    exact_template("cc0", "cc0 1 0"),
    exact_template("epl", "eclipse public license"),
    exact_template("lgpl", "gnu lesser general public license"),
    exact_template("mpl", "mozilla public license"),
)

# Optional Creative Commons terms beyond attribution, mapped from their codes to their common spellings.
_COMMERCIAL_TERMS = {"": [""], "-nc": ["noncommercial", "non commercial"]}
_ADAPTATION_TERMS = {
    "": [""],
    "-nd": ["noderivatives", "no derivatives", "noderivs", "no derivative works"],
    "-sa": ["sharealike", "share alike"],
}


def _generate_creative_commons_templates() -> Iterator[LicenseTemplate]:
    """Yield templates for the URL, code and full names of each of the six Creative Commons licenses."""
    for (commercial, commercial_names), (adaptation, adaptation_names) in product(
        _COMMERCIAL_TERMS.items(), _ADAPTATION_TERMS.items()
    ):
        suffix = commercial + adaptation
        names = [
            f"attribution {first} {second}"
            for first, second in product(commercial_names, adaptation_names)
        ]
        wordings = [
            f"creativecommons.org/licenses/by{suffix}",
            *(f"creative commons {name}" for name in names),
        ]
        # Skip these for plain CC BY: its code is already in FAMILY_NAMES, and "attribution" alone is too generic.
        wordings += [f"cc-by{suffix}", *names] if suffix else []
        yield from (exact_template(f"cc-by{suffix}", wording) for wording in wordings)


CREATIVE_COMMONS = tuple(_generate_creative_commons_templates())

# SPDX file headers. The identifier starts with the license family and may be followed by a version.
SPDX_HEADERS = tuple(
    exact_template(family, f"SPDX-License-Identifier: {family}")
    for family in "agpl apache bsd epl gpl isc lgpl mit mpl unlicense zlib".split()
)

# Opening sentences of standard license texts and file headers, which many files include without naming the license.
NOTICES = (
    LicenseTemplate(
        "apache",
        """Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
        See the License for the specific language governing permissions and limitations under the License.""",
        ("without warranties or conditions", "governing permissions"),
    ),
    LicenseTemplate(
        "bsd",
        """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met: Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer.""",
        ("source and binary forms", "are permitted"),
    ),
    LicenseTemplate(
        "gpl",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General
        Public License as published by the Free Software Foundation, either version 3 of the License, or (at your
        option) any later version.""",
        ("can redistribute it", "gnu general public"),
    ),
    LicenseTemplate(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
        ("with or without fee", "is hereby granted"),
    ),
    LicenseTemplate(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software.""",
        ("permission is hereby granted", "without restriction"),
    ),
    LicenseTemplate(
        "unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
        ("free and unencumbered", "public domain"),
    ),
    LicenseTemplate(
        "zlib",
        """Permission is granted to anyone to use this software for any purpose, including commercial applications,
        and to alter it and redistribute it freely, subject to the following restrictions: The origin of this
        software must not be misrepresented.""",
        ("redistribute it freely", "must not be misrepresented"),
    ),
)

TEMPLATES = (*FAMILY_NAMES, *OTHER_NAMES, *CREATIVE_COMMONS, *SPDX_HEADERS, *NOTICES)
