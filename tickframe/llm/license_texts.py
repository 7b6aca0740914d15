"""Licence texts and notices by SPDX name, as their stewards publish them.

Long texts lie in ``license_files``, each named after its licence; ``~spdx`` marks
the wording of the SPDX list where it differs from the steward's.
"""

import re
from importlib.resources import files

_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"""
_AS_IS = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE."""
_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_NAMES = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_AS_IS = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES;
LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN
CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS
SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

#: Where copies of a text begin besides its first word, as some leave out titles or preambles.
_STARTS = ["TERMS AND CONDITIONS FOR USE", "1. Definitions", "Everyone is permitted to copy", "Statement of Purpose", "By exercising the Licensed Rights",
           "Creative Commons Attribution-ShareAlike 4.0 International Public", "CC0 1.0 Universal", "Permission is hereby granted", "Preamble", "PREAMBLE"]
#: Where copies end besides the last word: before or after these words, as some leave out what follows the terms.
_ENDS = [("END OF TERMS AND CONDITIONS", True), ("END OF TERMS AND CONDITIONS", False), ("ADDENDUM: How to use", False), ("Exhibit A - Source", False),
         ("EXHIBIT A -Mozilla", False), ("Creative Commons is not a party to its", False), ("For more information, please refer to", False)]
#: The address of the Free Software Foundation in the files, and those that copies of other years carry.
_ADDRESS = r"51 Franklin St(reet)?, Fifth Floor,\s+Boston,?\s+MA\s+02110-1301,?\s+USA"
_ADDRESSES = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "51 Franklin St, Fifth Floor, Boston, MA 02110-1301 USA",
              "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", "59 Temple Place - Suite 330, Boston, MA 02111-1307, USA",
              "675 Mass Ave, Cambridge, MA 02139, USA"]
#: Notices that the long texts tell authors to use: (SPDX name, file, first words, words that follow).
_NOTICES = [
    ("Apache-2.0", "Apache-2.0", "Licensed under the Apache License", None),
    ("GPL-1.0-or-later", "GPL-1.0-only", "This program is free software;", "Also add information"),
    ("GPL-2.0-or-later", "GPL-2.0-only", "This program is free software;", "Also add information"),
    ("GPL-3.0-or-later", "GPL-3.0-only", "This program is free software:", "Also add information"),
    ("LGPL-2.0-or-later", "LGPL-2.0-only", "This library is free software;", "Also add information"),
    ("LGPL-2.1-or-later", "LGPL-2.1-only", "This library is free software;", "Also add information"),
    ("MPL-2.0", "MPL-2.0", "This Source Code Form is subject to", "If it is not possible"),
]
_CC = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
       "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}


def _addressed(text: str) -> list[str]:
    """``text`` as it is and with each other address that its copies carry."""
    return list(dict.fromkeys([text, *[re.sub(_ADDRESS, a, text) for a in _ADDRESSES]]))


def _copies(text: str) -> list[str]:
    """``text`` as it is found: whole, or without its title, preamble or appendix."""
    starts = [0] + [text.index(s) for s in _STARTS if s in text]
    ends = [len(text)] + [text.index(e) + len(e) * after for e, after in _ENDS if e in text]
    return [copy for s in starts for e in ends if s < e for copy in _addressed(text[s:e])]


def _titled(name: str, text: str, titles: list[str]) -> list[tuple[str, str]]:
    """``text`` without a title and with each of ``titles``, its clauses numbered or not."""
    texts = dict.fromkeys([text, re.sub(r"(?m)^\d\. ", "", text)])
    return [(name, title + t) for t in texts for title in ["", *[f"{x}\n" for x in titles]]]


_FILES = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in sorted(files(__package__).joinpath("license_files").iterdir(), key=lambda f: f.name)}


def _notice(file: str, first: str, following: str | None) -> list[str]:
    text = _FILES[file][_FILES[file].rindex(first) :]
    return _addressed(" ".join(text[: text.index(following) if following else None].split()))


#: (SPDX name, text).  A licence may have several texts: with and without its title, or a one-line notice.
LICENSES = [
    *_titled("MIT", _MIT, ["MIT License", "The MIT License", "The MIT License (MIT)"]),
    ("MIT", "Released under the MIT License."),
    *_titled("ISC", f"{_GRANT}, provided that the above copyright notice and this permission notice appear in all copies.\n{_AS_IS}",
             ["ISC License", "The ISC License", "ISC License (ISC)"]),
    *_titled("0BSD", f"{_GRANT}.\n{_AS_IS}", ["BSD Zero Clause License", "Zero-Clause BSD", "Zero-Clause BSD License", "0BSD"]),
    *_titled("BSD-2-Clause", f"{_BSD_TERMS}\n{_BSD_AS_IS}", ["BSD 2-Clause License", "The 2-Clause BSD License", "Simplified BSD License", "BSD License"]),
    *_titled("BSD-3-Clause", f"{_BSD_TERMS}\n{_BSD_NAMES}\n{_BSD_AS_IS}",
             ["BSD 3-Clause License", "The 3-Clause BSD License", "New BSD License", "Modified BSD License", "BSD License"]),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    *[(f"GPL-{v}.0-only", f"This work is licensed under the GNU General Public License, version {v}.") for v in (2, 3)],
    *[(f"LGPL-{v}-only", f"This work is licensed under the GNU Lesser General Public License, version {v.removesuffix('.0')}.") for v in ("2.1", "3.0")],
    ("AGPL-3.0-only", "This work is licensed under the GNU Affero General Public License, version 3."),
    *[(f"CC-{k}-4.0", text) for k, name in _CC.items() for text in (
        f"Licensed under CC {k} 4.0.", f"This work is licensed under CC {k} 4.0.",
        f"This work is licensed under a Creative Commons {name} 4.0 International License.")],
    *[(name, text) for name, *where in _NOTICES for text in _notice(*where)],
    *[(name.split("~")[0], copy) for name, text in _FILES.items() for copy in _copies(text)],
]
