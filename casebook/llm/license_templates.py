"""Text templates for common licenses and their notices, by SPDX identifier.

Words in braces identify the license or distinguish it from a similar one, and must match exactly.
"""

import re
from collections.abc import Iterator
from importlib.resources import files

# Common phrasings of a license notice.
_NOTICE_TEMPLATES = (
    "This work is licensed under the {name}",
    "This work is licensed under a {name}",
    "licensed under the {name}",
    "licensed under {name}",
    "released under the {name}",
    "released under {name}",
    "distributed under the {name}",
    "available under the {name}",
    "under the terms of the {name}",
)

# License names and aliases used in those notices.
_LICENSE_NAMES = {
    "MIT": ("{MIT} License",),
    "ISC": ("{ISC} License",),
    "BSD-2-Clause": ("{BSD 2-Clause} License", "{2-Clause BSD} License"),
    "BSD-3-Clause": ("{BSD 3-Clause} License", "{3-Clause BSD} License"),
    "Apache-2.0": ("{Apache} License, Version {2.0}", "{Apache 2.0} License"),
    "MPL-2.0": ("{Mozilla Public License}, Version {2.0}",),
    "GPL-2.0": ("{GNU General Public License}, {version 2}", "{GPLv2}"),
    "GPL-3.0": ("{GNU General Public License}, {version 3}", "{GPLv3}"),
    "LGPL-2.1": ("{GNU Lesser General Public License}, {version 2.1}",),
    "LGPL-3.0": ("{GNU Lesser General Public License}, {version 3}", "{LGPLv3}"),
    "AGPL-3.0": ("{GNU Affero General Public License}, {version 3}", "{AGPLv3}"),
    "CC0-1.0": ("{CC0} 1.0",),
    "CC-BY-4.0": ("{CC BY 4.0}", "{Creative Commons Attribution 4.0}"),
    "CC-BY-SA-4.0": ("{CC BY-SA 4.0}", "{Creative Commons Attribution-ShareAlike 4.0}"),
    "CC-BY-NC-4.0": (
        "{CC BY-NC 4.0}",
        "{Creative Commons Attribution-NonCommercial 4.0}",
    ),
    "CC-BY-ND-4.0": (
        "{CC BY-ND 4.0}",
        "{Creative Commons Attribution-NoDerivatives 4.0}",
    ),
    "CC-BY-NC-SA-4.0": ("{CC BY-NC-SA 4.0}",),
    "CC-BY-NC-ND-4.0": ("{CC BY-NC-ND 4.0}",),
}

_GNU_HEADER = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {{{name}}} as published by the Free Software Foundation, either {{version {version} of}} the
    License, or (at your option) any later version."""

_BSD_TERMS = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.
    2. {Redistributions in binary form} must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution."""

# Commonly quoted excerpts: the grant clause of a short license or the header of a long one.
_LICENSE_TEXTS = {
    "MIT": """
    {Permission is hereby granted, free of charge}, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions:
    The above copyright notice and this permission notice shall be included in all copies or
    substantial portions of the Software.""",
    "ISC": """
    Permission to use, copy, modify, and/or distribute this software for any purpose {with or
    without fee} is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies.""",
    "BSD-2-Clause": _BSD_TERMS,
    "BSD-3-Clause": f"""{_BSD_TERMS}
    3. Neither the name of the copyright holder nor the names of its contributors may be used to
    {{endorse or promote}} products derived from this software without specific prior written
    permission.""",
    "Apache-2.0": """
    Licensed under the {Apache} License, Version {2.0} (the "License"); you may not use this file
    except in compliance with the License. You may obtain a copy of the License at""",
    "MPL-2.0": """
    This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}. If a
    copy of the MPL was not distributed with this file, You can obtain one at""",
    "GPL-2.0": _GNU_HEADER.format(name="GNU General Public License", version="2"),
    "GPL-3.0": _GNU_HEADER.format(name="GNU General Public License", version="3"),
    "LGPL-2.1": _GNU_HEADER.format(
        name="GNU Lesser General Public License", version="2.1"
    ),
    "LGPL-3.0": _GNU_HEADER.format(
        name="GNU Lesser General Public License", version="3"
    ),
    "AGPL-3.0": _GNU_HEADER.format(
        name="GNU Affero General Public License", version="3"
    ),
    "Unlicense": "This is {free and unencumbered} software released into the public domain.",
    "LicenseRef-All-Rights-Reserved": "{All rights reserved}",
}

_BSD_DISCLAIMER = """
    THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
    IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
    FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
    CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
    CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
    SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY
    THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR
    OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
    POSSIBILITY OF SUCH DAMAGE."""

# Warranty disclaimers that follow the grant clause in the full license text.
_DISCLAIMERS = {
    "MIT": """
    THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING
    BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
    NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM,
    DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
    OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "ISC": """
    THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
    SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
    AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
    WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
    NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE
    OF THIS SOFTWARE.""",
    "BSD-2-Clause": _BSD_DISCLAIMER,
    "BSD-3-Clause": _BSD_DISCLAIMER,
}

# The identifying phrase of each license whose full text is stored in `license_texts`.
_TITLES = {
    "Apache-2.0": "Apache License Version 2.0",
    "MPL-2.0": "Mozilla Public License Version 2.0",
    "GPL-2.0": "GNU GENERAL PUBLIC LICENSE Version 2",
    "GPL-3.0": "GNU GENERAL PUBLIC LICENSE Version 3",
    "LGPL-2.1": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1",
    "LGPL-3.0": "GNU LESSER GENERAL PUBLIC LICENSE Version 3",
    "CC0-1.0": "CC0 1.0 Universal",
    "CC-BY-SA-4.0": "Attribution-ShareAlike 4.0 International Public License",
    "Unlicense": "free and unencumbered",
}


def _iter_full_texts() -> Iterator[tuple[str, str]]:
    """Yield each license's id and full text, plus a variant without any optional appendix."""
    for license_id, disclaimer in _DISCLAIMERS.items():
        yield license_id, _LICENSE_TEXTS[license_id] + disclaimer
    for license_id, title in _TITLES.items():
        text = (files(__package__) / "license_texts" / f"{license_id}.txt").read_text(
            "utf-8"
        )
        text = re.sub(
            r"\s+".join(map(re.escape, title.split())), r"{\g<0>}", text, count=1
        )
        yield license_id, text.rstrip(">.!\n")
        terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
        if end_marker:
            yield license_id, terms + end_marker


TEMPLATES: tuple[tuple[str, str], ...] = (
    *_LICENSE_TEXTS.items(),
    *_iter_full_texts(),
    *(
        (license_id, f"SPDX-License-Identifier: {{{license_id}}}")
        for license_id in _LICENSE_NAMES
    ),
    *(
        (license_id, notice.format(name=name))
        for license_id, names in _LICENSE_NAMES.items()
        for name in names
        for notice in _NOTICE_TEMPLATES
    ),
)
