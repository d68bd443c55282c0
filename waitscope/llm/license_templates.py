"""Notice templates for detecting common licenses."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

# Matches runs of letters, digits and non-ASCII characters. A to Z must be lowercased first.
LICENSE_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A license notice with required key phrases in square brackets. The first anchors a match."""

    label: str
    notice: str

    def __post_init__(self):
        if not self.key_phrases or not all(self.key_phrases):
            raise ValueError(
                f"The notice for {self.label} needs key phrases with words"
            )

    @property
    def words(self) -> list[str]:
        """All words of the notice."""
        return _tokenize(self.notice)

    @property
    def key_phrases(self) -> list[list[str]]:
        """The words of each key phrase."""
        return [_tokenize(phrase) for phrase in re.findall(r"\[(.*?)\]", self.notice)]

    @property
    def lead_in(self) -> int:
        """The number of words before the first key phrase."""
        return len(_tokenize(self.notice.partition("[")[0]))


def _tokenize(text: str) -> list[str]:
    return re.findall(LICENSE_WORD_PATTERN, text.encode().lower().decode())


# Three short phrases that are each sufficient to identify a license.
BASE_TEMPLATES = (
    Template("mit", "Released [under the MIT License]"),
    Template("apache-2", "Licensed under the [Apache License, Version 2].0"),
    Template("cc-by-nc", "Licensed under [CC BY-NC] 4.0"),
)

# GNU licenses as (label, name, published versions).
_GNU_LICENSES = (
    ("gpl", "GNU General Public License", ("1.0", "2.0", "3.0")),
    ("lgpl", "GNU Lesser General Public License", ("2.1", "3.0")),
    ("lgpl", "GNU Library General Public License", ("2.0",)),
    ("agpl", "GNU Affero General Public License", ("3.0",)),
    ("gfdl", "GNU Free Documentation License", ("1.2", "1.3")),
)

# Creative Commons license names by label, followed by their published versions.
_CREATIVE_COMMONS_LICENSES = {
    "cc-by": "Attribution",
    "cc-by-sa": "Attribution-ShareAlike",
    "cc-by-nd": "Attribution-NoDerivatives",
    "cc-by-nc": "Attribution-NonCommercial",
    "cc-by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "cc-by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# SPDX identifiers of other common licenses.
_OTHER_SPDX_IDS = (
    "0BSD Apache-1.1 Apache-2.0 Artistic-2.0 BSD-2-Clause BSD-3-Clause BSD-4-Clause BSL-1.0 "
    "CDDL-1.0 EPL-1.0 EPL-2.0 EUPL-1.2 ISC MIT MIT-0 MPL-1.1 MPL-2.0 Unlicense Zlib"
).split()


def _spdx_template(identifier: str) -> Template:
    """Build the template for an SPDX tag. Its label is the lowercased identifier without ".0"."""
    label = identifier.lower().replace(".0", "")
    return Template(label, f"[SPDX-License-Identifier: {identifier}]")


def _gnu_templates() -> Iterator[Template]:
    for family, name, versions in _GNU_LICENSES:
        for version in versions:
            short_version = version.removesuffix(".0")
            label = f"{family}-{short_version}"
            yield Template(
                label, f"licensed under the [{name}], [version {short_version}]"
            )
            yield Template(
                f"{label}-or-later",
                f"under the terms of the [{name}] as published by the Free Software Foundation, "
                f"either [version {short_version}] of the License, or (at your option) [any later version]",
            )
            yield from (
                _spdx_template(f"{family}-{version}{suffix}")
                for suffix in ("", "-or-later")
            )


def _creative_commons_templates() -> Iterator[Template]:
    for label, name in _CREATIVE_COMMONS_LICENSES.items():
        # Before version 4.0, NoDerivatives was spelled NoDerivs.
        for spelling in dict.fromkeys(
            [name, name.replace("NoDerivatives", "NoDerivs")]
        ):
            yield Template(label, f"licensed under a [Creative Commons {spelling}] 4.0")
        if label == "cc-by":
            # Without a version, "CC BY" is too common to identify a license.
            for version in _CREATIVE_COMMONS_VERSIONS:
                yield Template(label, f"Licensed under [CC BY {version}]")
        elif label not in (template.label for template in BASE_TEMPLATES):
            yield Template(label, f"Licensed under [{label}] 4.0")


# The standard wording of each license's notice, grant or SPDX tag.
TEMPLATES = (
    *BASE_TEMPLATES,
    *_gnu_templates(),
    *_creative_commons_templates(),
    *map(_spdx_template, _OTHER_SPDX_IDS),
    Template("all-rights-reserved", "[All rights reserved]"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    Template("bsd-2-clause", "under the [BSD 2-Clause] License"),
    Template("bsd-3-clause", "under the [BSD 3-Clause] License"),
    Template(
        "bsd-3-clause", "may be used to [endorse or promote products derived] from this"
    ),
    Template("bsl-1", "Distributed under the [Boost Software License], Version 1.0"),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("epl", "under the terms of the [Eclipse Public License]"),
    Template("epl-1", "under the terms of the [Eclipse Public License v1.0]"),
    Template("epl-1", "under the terms of the [Eclipse Public License - v 1.0]"),
    Template("epl-2", "under the terms of the [Eclipse Public License 2.0]"),
    Template("epl-2", "under the terms of the [Eclipse Public License v2.0]"),
    Template("epl-2", "under the terms of the [Eclipse Public License v. 2.0]"),
    Template(
        "isc",
        "[Permission to use, copy, modify, and/or distribute] this software for any purpose "
        "[with or without fee] is hereby granted",
    ),
    Template("lgpl", "under the terms of the [GNU Lesser General Public License]"),
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person [obtaining a copy] "
        "of this software and associated documentation files",
    ),
    Template("mpl-1.1", "subject to the [Mozilla Public License] Version [1.1]"),
    Template("mpl-2", "subject to the terms of the [Mozilla Public License], v. [2.0]"),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
)
