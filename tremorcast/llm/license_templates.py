"""Full texts and standard notices of common licences, keyed by SPDX identifier."""

from importlib.resources import files

RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

_ISC_GRANT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies.
"""

_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

_BSD_THIRD_CLAUSE = """
Neither the name of the copyright holder nor the names of its contributors may be used to endorse
or promote products derived from this software without specific prior written permission.
"""

_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{title} as published by the Free Software Foundation, either version {version} of the License, or
(at your option) any later version.
"""

# Common opening phrases of one-line licence notices.
_NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under",
    "This work is licensed under",
    "This project is licensed under",
    "Text is available under",
)

# Maps Creative Commons condition codes to their full names.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}


def _read_license_text(name: str) -> str:
    return (files(__package__) / "license_texts" / f"{name}.txt").read_text(
        encoding="utf-8"
    )


def _build_notices(*titles: str) -> list[str]:
    return [f"{prefix} {title}" for title in titles for prefix in _NOTICE_PREFIXES]


def _with_first_paragraph(text: str) -> list[str]:
    return [text, text.split("\n\n")[0]]


def _build_gnu_templates(title: str, version: str) -> list[str]:
    header = _GNU_HEADER.format(title=title, version=version)
    return [header, *_build_notices(f"the {title}, version {version}")]


def _build_cc_templates(code: str) -> list[str]:
    full_name = "-".join(_CC_CONDITIONS[part] for part in code.split("-"))
    return _build_notices(
        f"CC {code} 4.0", f"a Creative Commons {full_name} 4.0 International License"
    )


TEMPLATES = {
    "AGPL-3.0": _build_gnu_templates("GNU Affero General Public License", "3"),
    "Apache-2.0": [
        *_with_first_paragraph(_APACHE_HEADER),
        *_build_notices("the Apache License, Version 2.0", "the Apache 2.0 License"),
        _read_license_text("Apache-2.0"),
    ],
    "Artistic-1.0-Perl": [_read_license_text("Artistic-1.0-Perl")],
    "BSD-2-Clause": [
        *_build_notices("the BSD 2-Clause License"),
        _read_license_text("BSD-2-Clause"),
    ],
    "BSD-3-Clause": [
        _BSD_THIRD_CLAUSE,
        *_build_notices("the BSD 3-Clause License"),
        _read_license_text("BSD-3-Clause"),
        _read_license_text("BSD-3-Clause-Regents"),
    ],
    **{
        f"CC-{code}-4.0": _build_cc_templates(code)
        for code in ("BY", "BY-NC", "BY-NC-ND", "BY-NC-SA", "BY-ND", "BY-SA")
    },
    "CC0-1.0": [
        *_build_notices("CC0 1.0", "CC0 1.0 Universal"),
        _read_license_text("CC0-1.0"),
    ],
    "GFDL-1.2": [_read_license_text("GFDL-1.2")],
    "GFDL-1.3": [_read_license_text("GFDL-1.3")],
    "GPL-1.0": [_read_license_text("GPL-1.0")],
    "GPL-2.0": [
        *_build_gnu_templates("GNU General Public License", "2"),
        _read_license_text("GPL-2.0"),
    ],
    "GPL-3.0": [
        *_build_gnu_templates("GNU General Public License", "3"),
        _read_license_text("GPL-3.0"),
    ],
    "ISC": [_ISC_GRANT, *_build_notices("the ISC License"), _read_license_text("ISC")],
    "LGPL-2.0": [_read_license_text("LGPL-2.0")],
    "LGPL-2.1": [
        *_build_gnu_templates("GNU Lesser General Public License", "2.1"),
        _read_license_text("LGPL-2.1"),
    ],
    "LGPL-3.0": [
        *_build_gnu_templates("GNU Lesser General Public License", "3"),
        _read_license_text("LGPL-3.0"),
    ],
    RIGHTS_RESERVED: [
        "All rights reserved",
        "Alle Rechte vorbehalten",
        "Todos los derechos reservados",
        "Tous droits réservés",
    ],
    "MIT": [*_with_first_paragraph(_MIT), *_build_notices("the MIT License")],
    "MPL-1.1": [_read_license_text("MPL-1.1")],
    "MPL-2.0": [
        _MPL_HEADER,
        *_build_notices("the Mozilla Public License, version 2.0"),
        _read_license_text("MPL-2.0"),
    ],
    "Unlicense": _with_first_paragraph(_read_license_text("Unlicense")),
}
