"""Text templates for license detection, labelled with SPDX identifiers."""

from typing import NamedTuple


class Template(NamedTuple):
    """A license text to match: a one-line ``notice``, a file ``header``, the full ``terms`` or an ``excerpt``."""

    license_id: str
    kind: str
    text: str


# License names as they appear in notices.
_LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2"],
    "GPL-3.0": ["GNU General Public License, version 3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
}

# Creative Commons license conditions and their valid combinations.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "SA": "ShareAlike",
    "ND": "NoDerivatives",
}
_CC_COMBINATIONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

# Opening passages of the license texts and their recommended file headers.
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list
of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_ENDORSEMENT = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""
_UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at"""
_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public
License as published by the Free Software Foundation, either version {} of the License, or (at your option) any later
version."""

# Remaining text of the short licenses, after the opening passages above.
_MIT_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF
CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN
THE SOFTWARE."""
_ISC_DISCLAIMER = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR
ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH
THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A
PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT,
INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF
SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY
OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_UNLICENSE_DEDICATION = """In jurisdictions that recognize copyright laws, the author or authors of this software
dedicate any and all copyright interest in the software to the public domain. We make this dedication for the benefit
of the public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act
of relinquishment in perpetuity of all present and future rights to this software under copyright law."""
_UNLICENSE_DISCLAIMER = _MIT_DISCLAIMER.replace(" OR COPYRIGHT HOLDERS", "")
_UNLICENSE_LINK = "For more information, please refer to https://unlicense.org"


def _short_license_templates(
    license_id: str, opening: str, *remaining_sections: str
) -> list[Template]:
    """Build terms and excerpt templates. The opening, often quoted alone, identifies the license but is too short to match the full terms."""
    return [
        Template(license_id, "terms", " ".join([opening, *remaining_sections])),
        Template(license_id, "excerpt", opening),
    ]


def _creative_commons_templates(combination: str) -> list[Template]:
    title = "-".join(_CC_CONDITIONS[condition] for condition in combination.split("-"))
    notices = (
        f"under CC {combination} 4.0",
        f"Creative Commons {title} 4.0 International",
    )
    return [Template(f"CC-{combination}-4.0", "notice", notice) for notice in notices]


STANDARD_TEMPLATES = (
    *(
        Template(license_id, "notice", f"under the {name}")
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
    ),
    *(
        template
        for combination in _CC_COMBINATIONS
        for template in _creative_commons_templates(combination)
    ),
    Template("CC0-1.0", "notice", "CC0 1.0 Universal Public Domain Dedication"),
    Template("LicenseRef-all-rights-reserved", "notice", "All rights reserved"),
    *_short_license_templates("MIT", _MIT, _MIT_DISCLAIMER),
    *_short_license_templates("ISC", _ISC, _ISC_DISCLAIMER),
    *_short_license_templates("BSD-2-Clause", _BSD, _BSD_DISCLAIMER),
    *_short_license_templates(
        "BSD-3-Clause", f"{_BSD} {_BSD_ENDORSEMENT}", _BSD_DISCLAIMER
    ),
    *_short_license_templates(
        "Unlicense",
        _UNLICENSE,
        _UNLICENSE_DEDICATION,
        _UNLICENSE_DISCLAIMER,
        _UNLICENSE_LINK,
    ),
    Template("Apache-2.0", "header", _APACHE),
    Template("MPL-2.0", "header", _MOZILLA),
    Template("GPL-2.0", "header", _GNU.format("General", "2")),
    Template("GPL-3.0", "header", _GNU.format("General", "3")),
    Template("LGPL-2.1", "header", _GNU.format("Lesser General", "2.1")),
    Template("LGPL-3.0", "header", _GNU.format("Lesser General", "3")),
    Template("AGPL-3.0", "header", _GNU.format("Affero General", "3")),
)
