"""Text templates for license detection."""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property

# Matches runs of ASCII letters, digits and any non-ASCII characters. Expects lowercased text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """A license name or a sentence from its notice. Square brackets mark the key phrases a match must contain."""

    label: str
    wording: str

    def __post_init__(self) -> None:
        if not self.key_phrases or not all(self.key_phrases):
            raise ValueError(
                f"a template needs one or more [key phrases] with words in them: {self.wording!r}"
            )

    @cached_property
    def words(self) -> list[str]:
        return _words(self.wording)

    @cached_property
    def key_phrases(self) -> list[range]:
        """The index range of each key phrase in ``words``."""
        spans = (
            match.span() for match in re.finditer(r"\[.*?\]", self.wording, re.DOTALL)
        )
        return [
            range(*(len(_words(self.wording[:offset])) for offset in span))
            for span in spans
        ]


def _words(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.lower())


# Names of the three most common license families.
FAMILY_NAMES = (
    Template("mit", "[MIT License]"),
    Template("apache", "[Apache License]"),
    Template("gpl", "[General Public License]"),
)

# Short names, identifiers and opening sentences of public license notices.
_AS_PUBLISHED = "as published by the Free Software Foundation, either"
NOTICES = (
    Template(
        "mit",
        "Permission is hereby granted, [free of charge, to any person obtaining a copy] of this software",
    ),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template("apache-2.0", "Licensed under the [Apache License], Version [2.0]"),
    Template("apache-2.0", "[SPDX-License-Identifier: Apache-2.0]"),
    Template("gpl-2.0", "under the [GNU General Public License], [version 2]"),
    Template("gpl-2.0", f"[GNU General Public License] {_AS_PUBLISHED} [version 2]"),
    Template("gpl-2.0", "[SPDX-License-Identifier: GPL-2.0]"),
    Template("gpl-3.0", "under the [GNU General Public License], [version 3]"),
    Template("gpl-3.0", f"[GNU General Public License] {_AS_PUBLISHED} [version 3]"),
    Template("gpl-3.0", "[SPDX-License-Identifier: GPL-3.0]"),
    Template("lgpl", "GNU [Lesser General Public License]"),
    Template("agpl", "GNU [Affero General Public License]"),
    Template("mpl", "the [Mozilla Public License]"),
    Template("epl", "the [Eclipse Public License]"),
    Template("bsd", "[BSD License]"),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, are permitted",
    ),
    Template(
        "isc",
        "use, copy, modify, and/or [distribute this software] for any purpose [with or without fee]",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software] released into the [public domain]",
    ),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("cc-by", "[CC BY 4.0]"),
    Template("cc-by", "[Creative Commons Attribution 4.0] International"),
    Template("cc-by-sa", "[CC BY-SA]"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike]"),
    Template("cc-by-nc", "[CC BY-NC]"),
    Template("cc-by-nc", "[Creative Commons Attribution-NonCommercial]"),
    Template("all-rights-reserved", "[All rights reserved]"),
)

TEMPLATES = (*FAMILY_NAMES, *NOTICES)
