"""Text templates for license detection."""

from __future__ import annotations

from typing import NamedTuple

NOTICE_SIMILARITY = 0.8
CLAUSE_SIMILARITY = 0.75


class LicenseTemplate(NamedTuple):
    """Matches spans whose word edit distance from `text` is at most (1 - `min_similarity`) times its word count."""

    label: str
    text: str
    min_similarity: float = 1.0


def _gnu_notice(name: str) -> str:
    return (
        "is free software: you can redistribute it and/or modify it under the terms of the "
        f"GNU {name} License as published by the Free Software Foundation"
    )


# The three phrases for which every scan counts each occurrence by position.
BASE_PHRASES = (
    LicenseTemplate("cc-by", "CC BY"),
    LicenseTemplate("gpl", "General Public License"),
    LicenseTemplate("reserved", "All rights reserved"),
)

# License names must match exactly, because changing one word can name a different license.
LICENSE_NAMES = (
    LicenseTemplate("agpl", "Affero General Public License"),
    LicenseTemplate("apache", "Apache License"),
    LicenseTemplate("bsd", "BSD License"),
    LicenseTemplate("cc-by", "Creative Commons Attribution"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0"),
    LicenseTemplate("lgpl", "Lesser General Public License"),
    LicenseTemplate("mit", "MIT License"),
    LicenseTemplate("mpl", "Mozilla Public License"),
    LicenseTemplate("boost", "Boost Software License"),
    LicenseTemplate("epl", "Eclipse Public License"),
    LicenseTemplate("gfdl", "GNU Free Documentation License"),
    LicenseTemplate("isc", "ISC License"),
    *(
        LicenseTemplate(name, f"{name}{suffix}")
        for name, versions in {"gpl": "23", "lgpl": "23", "agpl": "3"}.items()
        for version in versions
        for suffix in (f"v{version}", f" v{version}", f"-{version}")
    ),
)

# SPDX tags, truncated after the license family part of the identifier.
SPDX_TAGS = tuple(
    LicenseTemplate(family.lower(), f"SPDX-License-Identifier: {family}")
    for family in "AGPL Apache BSD CC0 EPL GFDL GPL ISC LGPL MIT MPL Unlicense Zlib".split()
)

# Standard opening sentences of common open-source licenses, fuzzy-matched because they are often lightly edited.
NOTICES = tuple(
    LicenseTemplate(label, text, NOTICE_SIMILARITY)
    for label, text in {
        "agpl": _gnu_notice("Affero General Public"),
        "apache": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
        "in compliance with the License. You may obtain a copy of the License at",
        "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
        "gpl": _gnu_notice("General Public"),
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
        "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
        "lgpl": _gnu_notice("Lesser General Public"),
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
        "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the "
        "MPL was not distributed with this file, You can obtain one at",
        "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, "
        "modify, publish, use, compile, sell, or distribute this software",
    }.items()
)

# Standard conditions and disclaimers of those licenses, which are often quoted without the opening notice.
_CLAUSE_TEXTS = {
    "apache": [
        "Unless required by applicable law or agreed to in writing, software distributed under the License is "
        'distributed on an "AS IS" BASIS',
        "See the License for the specific language governing permissions and limitations under the License",
    ],
    "bsd": [
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
        "following disclaimer",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation",
        'This software is provided by the copyright holders and contributors "as is" and any express or implied '
        "warranties",
    ],
    "gpl": [
        "is distributed in the hope that it will be useful, but without any warranty; without even the implied "
        "warranty of merchantability or fitness for a particular purpose",
    ],
    "isc": [
        'The software is provided "as is" and the author disclaims all warranties with regard to this software'
    ],
    "mit": [
        "The above copyright notice and this permission notice shall be included in all copies or substantial "
        "portions of the Software",
        'The Software is provided "as is", without warranty of any kind, express or implied',
        "In no event shall the authors or copyright holders be liable for any claim, damages or other liability",
    ],
    "zlib": [
        "The origin of this software must not be misrepresented; you must not claim that you wrote the original "
        "software",
    ],
}
CLAUSES = tuple(
    LicenseTemplate(label, text, CLAUSE_SIMILARITY)
    for label, texts in _CLAUSE_TEXTS.items()
    for text in texts
)

TEMPLATES = (*BASE_PHRASES, *LICENSE_NAMES, *SPDX_TAGS, *NOTICES, *CLAUSES)
