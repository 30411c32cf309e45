"""Licences that corpora often hold, as texts and as the one-line notices that name them.

Longer texts are in the folder ``licence_files``, named by licence; ``+1`` marks another wording of one.
"""

import pathlib
import re
from collections.abc import Iterator

TEXTS = {
    "MIT": """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
""",
    "ISC": """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
""",
}

END_OF_TERMS = "END OF TERMS AND CONDITIONS"

# How the notices name each licence.
NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0", "Mozilla Public License 2.0"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU General Public License v2.0"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU General Public License v3.0"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0"],
    **{f"CC-{kind}-4.0": [f"CC {kind} 4.0", f"CC {kind} 4.0 License", f"Creative Commons {words} 4.0 International License"]
       for kind, words in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial",
                           "BY-ND": "Attribution-NoDerivatives", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                           "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items()},
}
SUBJECTS = ["", "This work is ", "This project is ", "This software is ", "This file is "]
VERBS = ["licensed", "released", "distributed"]

NOTICES = {f"{subject}{verb} under {article}{name}.": licence for licence, names in NAMES.items() for name in names
           for subject in SUBJECTS for verb in VERBS for article in ("", "the ", "a ")}
NOTICES |= {f"SPDX-License-Identifier: {licence}": licence for licence in NAMES}


def whole_texts() -> Iterator[tuple[str, str]]:
    """Licence and text of every wording: also without what follows the terms, and BSD clauses without numbers."""
    files = sorted((pathlib.Path(__file__).parent / "licence_files").glob("*.txt"))
    for licence, text in [*TEXTS.items(), *((file.stem.split("+")[0], file.read_text("utf-8")) for file in files)]:
        yield licence, text
        if END_OF_TERMS in text:
            terms = text.split(END_OF_TERMS)[0]
            yield licence, terms
            yield licence, terms + END_OF_TERMS
        if licence.startswith("BSD-"):
            yield licence, re.sub(r"(?m)^\s*\d\. ", "", text)
