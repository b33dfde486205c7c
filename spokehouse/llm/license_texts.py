"""The standard wording of common licenses and of the notices that refer to them."""

from __future__ import annotations

# Keyword prefilter: a text with no match is assumed to contain no license statement.
CUE_PATTERN = (
    r"(?i)licen[cs]|copyright|rights\s+reserved|public\s+domain|permission|redistribut|warrant"
    r"|liab|damage|creative\s+commons|\bcc[\s-]*(by|0)\b|gpl"
)

# SPDX identifiers, mapped to the names that follow "licensed under", "released under", etc.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "Apache-2.0": ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    "BSD-2-Clause": ["the BSD 2-Clause License"],
    "BSD-3-Clause": ["the BSD 3-Clause License"],
    "MPL-2.0": ["the Mozilla Public License, Version 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2"],
    "GPL-3.0": ["the GNU General Public License, version 3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "GFDL-1.3": ["the GNU Free Documentation License, Version 1.3"],
    "CC0-1.0": ["CC0 1.0 Universal"],
}

# Creative Commons license names, keyed by abbreviation.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and
this permission notice shall be included in all copies or substantial portions of the Software."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met: 1. Redistributions of source code must
retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions
and the following disclaimer in the documentation and/or other materials provided with the
distribution."""

_BSD_3 = f"""{_BSD_2} 3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior written
permission."""

_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
file except in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0"""

_MOZILLA = "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the GNU
{kind} Public License as published by the Free Software Foundation, either version {version} of the
License, or (at your option) any later version."""

# (license identifier, template text) pairs. A license can have several templates.
TEMPLATES = (
    *(
        (key, f"under {name}")
        for key, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *((key, f"SPDX-License-Identifier: {key}") for key in _LICENSE_NAMES),
    *((f"CC-{key}-4.0", f"under CC {key} 4.0") for key in _CREATIVE_COMMONS),
    *(
        (f"CC-{key}-4.0", f"Creative Commons {name} 4.0")
        for key, name in _CREATIVE_COMMONS.items()
    ),
    ("MIT", _MIT),
    ("ISC", _ISC),
    ("BSD-2-Clause", _BSD_2),
    ("BSD-3-Clause", _BSD_3),
    ("Apache-2.0", _APACHE),
    ("MPL-2.0", _MOZILLA),
    ("GPL-2.0-or-later", _GNU.format(kind="General", version="2")),
    ("GPL-3.0-or-later", _GNU.format(kind="General", version="3")),
    ("LGPL-2.1-or-later", _GNU.format(kind="Lesser General", version="2.1")),
    ("AGPL-3.0-or-later", _GNU.format(kind="Affero General", version="3")),
    (
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
)

NEGATIONS = frozenset({"no", "not", "never", "neither", "nor", "non"})

# Words that name a license or limit its grant. Like numbers, they must match the template exactly.
DECISIVE_WORDS = NEGATIONS | frozenset(
    """mit isc apache bsd mozilla gnu lesser affero documentation cc cc0 by sa nd nc attribution
    sharealike noderivatives noncommercial commercial only except later without sell""".split()
)
