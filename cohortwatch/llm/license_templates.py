"""Default licence text and notice templates for licence scanning."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A reference text that identifies a licence.

    A match may differ from ``text`` anywhere except in the ``key`` phrase, which distinguishes
    this licence from similar ones, for example by its name and version.
    """

    license_id: str
    kind: str
    text: str
    key: str = ""


# SPDX identifiers mapped to the names used for those licences in notices.
_LICENSE_NAMES = {
    "MIT": ["the MIT License"],
    "ISC": ["the ISC License"],
    "BSD-2-Clause": ["the BSD 2-Clause License", "the 2-Clause BSD License"],
    "BSD-3-Clause": ["the BSD 3-Clause License", "the 3-Clause BSD License"],
    "Apache-2.0": [
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "Apache 2.0",
    ],
    "MPL-2.0": ["the Mozilla Public License, v. 2.0", "the Mozilla Public License 2.0"],
    "EPL-2.0": ["the Eclipse Public License 2.0"],
    "GPL-2.0": ["the GNU General Public License, version 2", "the GPLv2"],
    "GPL-3.0": ["the GNU General Public License, version 3", "the GPLv3"],
    "LGPL-2.1": ["the GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["the GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["the GNU Affero General Public License, version 3"],
    "Unlicense": ["the Unlicense"],
    "CC0-1.0": ["CC0 1.0"],
}

# Short and long names of the Creative Commons licences, and the versions in common use.
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")

# Phrases that precede the licence name in a one-line notice.
_NOTICE_PREFIXES = (
    "This work is licensed under",
    "Licensed under",
    "Released under",
    "Distributed under",
)

# Published texts of short licences, and the standard file headers of longer ones.
_MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions: The above copyright notice and this
permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
_ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without
fee is hereby granted, provided that the above copyright notice and this permission notice appear
in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD
TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL
THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
_BSD_CONDITIONS = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions
and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of
conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution.
"""
_BSD_ENDORSEMENT = """
3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission.
"""
_BSD_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
_APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
language governing permissions and limitations under the License.
"""
_MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
_GNU_HEADER = """
This program is free software: you can redistribute it and/or modify it under the terms of the
{grant} of the License, or (at your option) any later version.
"""
_GNU_GRANT = "GNU {} Public License as published by the Free Software Foundation, either version {}"
_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}


def standard_templates() -> list[LicenseTemplate]:
    """Return full-text, file header, one-line notice and SPDX tag templates for common licences."""
    rights_reserved = "All rights reserved"
    templates = [
        LicenseTemplate("MIT", "text", _MIT_TEXT),
        LicenseTemplate("ISC", "text", _ISC_TEXT),
        LicenseTemplate("BSD-2-Clause", "text", _BSD_CONDITIONS + _BSD_DISCLAIMER),
        LicenseTemplate(
            "BSD-3-Clause",
            "text",
            _BSD_CONDITIONS + _BSD_ENDORSEMENT + _BSD_DISCLAIMER,
            "endorse",
        ),
        LicenseTemplate("Apache-2.0", "header", _APACHE_HEADER, "Apache"),
        LicenseTemplate("MPL-2.0", "header", _MPL_HEADER, "Mozilla"),
        LicenseTemplate(
            "LicenseRef-All-Rights-Reserved", "notice", rights_reserved, rights_reserved
        ),
    ]
    for license_id, name_and_version in _GNU_LICENSES.items():
        grant = _GNU_GRANT.format(*name_and_version)
        header = _GNU_HEADER.format(grant=grant)
        templates.append(LicenseTemplate(license_id, "header", header, grant))

    names_by_id = _LICENSE_NAMES | {
        f"CC-{short}-{version}": [
            f"CC {short} {version}",
            f"a Creative Commons {long} {version}",
        ]
        for short, long in _CREATIVE_COMMONS.items()
        for version in _CREATIVE_COMMONS_VERSIONS
    }
    for license_id, names in names_by_id.items():
        tag = f"SPDX-License-Identifier: {license_id}"
        templates.append(LicenseTemplate(license_id, "tag", tag, tag))
        for name in names:
            key = name.removeprefix("the ").removeprefix("a ")
            for prefix in _NOTICE_PREFIXES:
                templates.append(
                    LicenseTemplate(license_id, "notice", f"{prefix} {name}", key)
                )
    return templates
