"""Default templates for license detection.

Includes each license's full public text, standard headers and common one-line notices, keyed by
SPDX identifier. The full MIT and BSD texts are defined inline; the rest are in ``license_texts``.
AGPL-3.0 and the Creative Commons NC and ND variants have no file there. To avoid misclassifying
them as a more permissive related license, they reuse its text with their own title or clause.
"""

from importlib.resources import files

_GNU_NAMES = {
    "GPL-2.0": ("GNU General Public License", "2"),
    "GPL-3.0": ("GNU General Public License", "3"),
    "LGPL-2.1": ("GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License", "3"),
    "AGPL-3.0": ("GNU Affero General Public License", "3"),
}

_GNU_WORDINGS = [
    "This work is licensed under the {name}, version {version}.",
    "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the {name} as published by the Free Software Foundation, either version {version} of the"
    " License, or (at your option) any later version.",
]

_AFFERO_CLAUSE = """
Remote Network Interaction; Use with the GNU General Public License.

Notwithstanding any other provision of this License, if you modify the Program, your modified
version must prominently offer all users interacting with it remotely through a computer network
(if your version supports such interaction) an opportunity to receive the Corresponding Source of
your version by providing access to the Corresponding Source from a network server at no charge,
through some standard or customary means of facilitating copying of software.
"""

_CREATIVE_COMMONS_NAMES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

_CREATIVE_COMMONS_WORDINGS = [
    "Licensed under CC {code} 4.0.",
    "This work is licensed under a Creative Commons {name} 4.0 International License.",
]

# Directly above a license, this phrase ends the copyright line and doesn't mark the work proprietary.
_ALL_RIGHTS_RESERVED = "All rights reserved."

_MIT_GRANT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:
"""

_MIT_TERMS = """
The above copyright notice and this permission notice shall be included in all copies or
substantial portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT
OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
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

_BSD_THIRD_CONDITION = """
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
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
"""

_APACHE_DISCLAIMER = """
http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License
is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express
or implied. See the License for the specific language governing permissions and limitations under
the License.
"""

_WORDINGS = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        _MIT_GRANT,
        _MIT_GRANT + _MIT_TERMS,
        _ALL_RIGHTS_RESERVED + _MIT_GRANT + _MIT_TERMS,
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        _APACHE_HEADER,
        _APACHE_HEADER + _APACHE_DISCLAIMER,
        _ALL_RIGHTS_RESERVED + _APACHE_HEADER + _APACHE_DISCLAIMER,
    ],
    "BSD-2-Clause": [
        "Licensed under the BSD 2-Clause License.",
        _BSD_CONDITIONS,
        _BSD_CONDITIONS + _BSD_DISCLAIMER,
        _ALL_RIGHTS_RESERVED + _BSD_CONDITIONS + _BSD_DISCLAIMER,
    ],
    "BSD-3-Clause": [
        "Licensed under the BSD 3-Clause License.",
        _BSD_CONDITIONS + _BSD_THIRD_CONDITION,
        _BSD_CONDITIONS + _BSD_THIRD_CONDITION + _BSD_DISCLAIMER,
        _ALL_RIGHTS_RESERVED + _BSD_CONDITIONS + _BSD_THIRD_CONDITION + _BSD_DISCLAIMER,
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted, provided that the above copyright notice and this"
        " permission notice appear in all copies.",
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a"
        " copy of the MPL was not distributed with this file, You can obtain one at"
        " https://mozilla.org/MPL/2.0/.",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "CC0-1.0": ["This work is marked with CC0 1.0 Universal."],
    "LicenseRef-Proprietary": [_ALL_RIGHTS_RESERVED],
    **{
        spdx: [
            template.format(name=name, version=version) for template in _GNU_WORDINGS
        ]
        for spdx, (name, version) in _GNU_NAMES.items()
    },
    **{
        f"CC-{code}-4.0": [
            template.format(code=code, name=name)
            for template in _CREATIVE_COMMONS_WORDINGS
        ]
        for code, name in _CREATIVE_COMMONS_NAMES.items()
    },
}


def _get_full_license_texts() -> dict[str, list[str]]:
    license_dir = files("kerbside.llm") / "license_texts"
    bundled_texts = {
        file.name.removesuffix(".txt"): file.read_text("utf-8")
        for file in license_dir.iterdir()
    }
    texts = {spdx: [text] for spdx, text in bundled_texts.items()}
    texts["ISC"].append(f"{_ALL_RIGHTS_RESERVED}\n{bundled_texts['ISC']}")
    texts.setdefault("AGPL-3.0", [bundled_texts["GPL-3.0"] + _AFFERO_CLAUSE])
    for code, name in _CREATIVE_COMMONS_NAMES.items():
        base_code = "BY-SA" if code.endswith("SA") else "BY"
        title, text = (
            f"{_CREATIVE_COMMONS_NAMES[base_code]} 4.0",
            bundled_texts[f"CC-{base_code}-4.0"],
        )
        texts.setdefault(f"CC-{code}-4.0", [text.replace(title, f"{name} 4.0")])
    return texts


_FULL_LICENSE_TEXTS = _get_full_license_texts()

TEMPLATES = {
    spdx: templates + _FULL_LICENSE_TEXTS.get(spdx, [])
    for spdx, templates in _WORDINGS.items()
}
