"""The built-in license catalog, keyed by SPDX identifier."""

from collections.abc import Iterator
from importlib import resources
from itertools import product

# Each license's category, followed by the names used for it in one-line notices.
LICENSES = {
    "0BSD": ("permissive", "Zero-Clause BSD License"),
    "Apache-2.0": ("permissive", "Apache License, Version 2.0", "Apache License 2.0"),
    "Artistic-1.0-Perl": ("permissive",),
    "BSD-2-Clause": ("permissive", "BSD 2-Clause License"),
    "BSD-3-Clause": ("permissive", "BSD 3-Clause License"),
    "ISC": ("permissive", "ISC License"),
    "MIT": ("permissive", "MIT License", "MIT License (MIT)"),
    "CC0-1.0": ("permissive", "CC0 1.0 Universal", "CC0"),
    "CC-BY-4.0": (
        "permissive",
        "Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA-4.0": (
        "copyleft",
        "Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "AGPL-3.0-only": (
        "copyleft",
        "GNU Affero General Public License, version 3",
        "AGPLv3",
    ),
    "GFDL-1.2-only": ("copyleft", "GNU Free Documentation License, version 1.2"),
    "GFDL-1.3-only": ("copyleft", "GNU Free Documentation License, version 1.3"),
    "GPL-1.0-only": ("copyleft", "GNU General Public License, version 1"),
    "GPL-2.0-only": ("copyleft", "GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0-only": ("copyleft", "GNU General Public License, version 3", "GPLv3"),
    "GPL-2.0-or-later": ("copyleft", "GNU General Public License, version 2 or later"),
    "GPL-3.0-or-later": ("copyleft", "GNU General Public License, version 3 or later"),
    "LGPL-2.0-only": ("copyleft", "GNU Library General Public License, version 2"),
    "LGPL-2.1-only": (
        "copyleft",
        "GNU Lesser General Public License, version 2.1",
        "LGPLv2.1",
    ),
    "LGPL-3.0-only": (
        "copyleft",
        "GNU Lesser General Public License, version 3",
        "LGPLv3",
    ),
    "MPL-1.1": ("copyleft", "Mozilla Public License, version 1.1"),
    "MPL-2.0": (
        "copyleft",
        "Mozilla Public License, version 2.0",
        "Mozilla Public License 2.0",
    ),
    "CC-BY-NC-4.0": (
        "non-commercial",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    "CC-BY-NC-SA-4.0": (
        "non-commercial",
        "Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "LicenseRef-Non-Commercial": ("non-commercial",),
    "LicenseRef-All-Rights-Reserved": ("proprietary",),
}

# The parts of a one-line notice that precede the license name.
_NOTICE_SUBJECTS = (
    "",
    "This work is",
    "This file is",
    "This project is",
    "This software is",
)
_NOTICE_VERBS = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
)
_NOTICE_ARTICLES = ("", "a", "the", "the terms of the")

# The published text of the short licenses, and the standard headers of the long ones.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this
software and associated documentation files (the "Software"), to deal in the Software without
restriction, including without limitation the rights to use, copy, modify, merge, publish,
distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are
permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.

{}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors
may be used to endorse or promote products derived from this software without specific prior
written permission."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or
without fee is hereby granted{}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""

_ISC_CONDITION = """, provided that the above copyright notice and this permission notice appear in
all copies"""

_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use
this file except in compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License."""

_GPL_HEADER = """This program is free software: you can redistribute it and/or modify it under the
terms of the GNU General Public License as published by the Free Software Foundation, either
version {} of the License, or (at your option) any later version."""

_MPL_HEADER = """This Source Code Form is subject to the terms of the Mozilla Public License,
v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at
https://mozilla.org/MPL/2.0/."""

LICENSE_TEXTS = {
    "0BSD": _ISC.format(""),
    "Apache-2.0": _APACHE_HEADER,
    "BSD-2-Clause": _BSD.format(""),
    "BSD-3-Clause": _BSD.format(_BSD_THIRD_CLAUSE),
    "ISC": _ISC.format(_ISC_CONDITION),
    "MIT": _MIT,
    "GPL-2.0-or-later": _GPL_HEADER.format(2),
    "GPL-3.0-or-later": _GPL_HEADER.format(3),
    "MPL-2.0": _MPL_HEADER,
    "LicenseRef-Non-Commercial": "Non-commercial use only.",
    "LicenseRef-All-Rights-Reserved": "All rights reserved.",
}


def iter_license_variants() -> Iterator[tuple[str, str, str]]:
    """Yield ``(license, category, text)`` for every known notice and text, with and without titles.

    The ``license_texts`` directory holds additional full texts as officially published.
    """
    for spdx_id, (category, *names) in LICENSES.items():
        texts = [f"SPDX-License-Identifier: {spdx_id}"]
        texts += map(
            " ".join,
            product(
                _NOTICE_SUBJECTS, _NOTICE_VERBS, _NOTICE_ARTICLES, [spdx_id, *names]
            ),
        )
        if spdx_id in LICENSE_TEXTS:
            titles = ["", *names, *(f"The {name}" for name in names)]
            texts += (f"{title}\n\n{LICENSE_TEXTS[spdx_id]}" for title in titles)
        license_file = resources.files(__package__) / f"license_texts/{spdx_id}.txt"
        if license_file.is_file():
            texts.append(license_file.read_text(encoding="utf-8"))
        yield from ((spdx_id, category, text) for text in texts)
