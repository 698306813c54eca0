"""Reference texts for the built-in licences."""

from collections.abc import Iterator
from itertools import product

MIT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction,
including without limitation the rights to use, copy, modify, merge, publish, distribute,
sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial
portions of the Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN
CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""

ISC_TEMPLATE = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted{condition}.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS
SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE
AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE
OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.
"""
ISC_CONDITION = """,
provided that the above copyright notice and this permission notice appear in all copies"""

BSD_TEMPLATE = """
Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met:

{clauses}

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR
IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR
CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL
DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE,
DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER
IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF
THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
BSD_CLAUSES = (
    """Redistributions of source code must retain the above copyright notice, this list of
    conditions and the following disclaimer.""",
    """Redistributions in binary form must reproduce the above copyright notice, this list of
    conditions and the following disclaimer in the documentation and/or other materials provided
    with the distribution.""",
    """Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.""",
)

APACHE_HEADER = """
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at

http://www.apache.org/licenses/LICENSE-2.0

Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or
implied. See the License for the specific language governing permissions and limitations under the
License.
"""

MPL_HEADER = """
This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of
the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""

UNLICENSE = """
This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in
source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any
means.

In jurisdictions that recognize copyright laws, the author or authors of this software dedicate any
and all copyright interest in the software to the public domain. We make this dedication for the
benefit of the public at large and to the detriment of our heirs and successors. We intend this
dedication to be an overt act of relinquishment in perpetuity of all present and future rights to
this software under copyright law.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT
NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.

For more information, please refer to <http://unlicense.org>
"""

GNU_GRANT = """
This {work} is free software: you can redistribute it and/or modify it under the terms of the {name}
{terms}.
"""
GNU_TERMS = (
    """as published by the Free Software Foundation, either version {} of the License, or (at your
    option) any later version""",
    """as published by the Free Software Foundation, either version {}, or (at your option) any
    later version""",
    "as published by the Free Software Foundation, version {} of the License",
    "as published by the Free Software Foundation, version {}",
    "version {} as published by the Free Software Foundation",
)
GNU_DISCLAIMER = """
This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without
even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {name} for
more details.
"""
GNU_COPY_NOTICE = """
You should have received a copy of the {name} along with this {work}. If not, {source}.
"""
GNU_SOURCES = (
    "see <https://www.gnu.org/licenses/>",
    *(
        f"write to the Free Software Foundation, Inc., {address} USA"
        for address in (
            "51 Franklin Street, Fifth Floor, Boston, MA 02110-1301",
            "51 Franklin St, Fifth Floor, Boston, MA 02110-1301",
            "59 Temple Place, Suite 330, Boston, MA 02111-1307",
        )
    ),
)

# SHA-256 digests of each long licence in canonical form, covering variants with different addresses
# and examples, with and without the "how to apply" appendix. Regenerate if canonicalisation changes.
LONG_TEXT_DIGESTS = {
    "Apache-2.0": (
        "0872d5f29249d3e6a555149f4cc2f8040b9bad1f1862746cf930bf8c9637b589",
        "dba2767b2e5a764d116e7d98d941ad962204cf737e77796bcb6113a606158fde",
        "d1beb623a92b7b3e6eac2f119bdeb5af76c172ebcf402c3e650a5098ccd6848c",
    ),
    "CC0-1.0": ("06e7a72726f77ea1bb6cde2266878eb83b45a3cff7fe529cb8d9b9f4a9e52188",),
    "GPL-2.0": (
        "d7d70a5bb547336d490619ac3c6e599c9833a73adf9df81d04b5aeb2e780a43f",
        "f9fc899c93bd744c70a0e48c2bc663cb904023ebd364b4db06be4be809ef7119",
        "49ccb9f1c2b8af5fad96920f8ecd19ebee7b703908c991a4d0a352bdead3182f",
        "22e536abb4becc811eea76df40b73478d235e8eeaea8ca0e9d029e7a3a9086f1",
        "4a3a92df6e0711e753398f00adf0e4b9b8f5f519a146a7ab3b2baed00816ebeb",
        "a0d8f6a563ac6e846f6243a6894423ee7d452cffdb2545879c66bf4ef573a90b",
    ),
    "GPL-3.0": (
        "875df70df17167d49eb375b5d7eeec9a3f83e3c2b160e2349a2edf6879c38a64",
        "45edc86f292eec71dbadca392f1f18bdfd5bb6a6282344d9638992b552d27a42",
        "7f4a0c22fde88aea65cfe0ff424530e6be2e0b12a30b976d169ce0a2456fe20f",
    ),
    "LGPL-2.1": (
        "ceb95aaf1adefb337fe6c3450256bdb78f977c63191e58fd106b5090a34528fb",
        "2e855bfe5e2bed583db38779f30970fccea0c62ee2775519c3e95de135207c40",
        "4c80ec06f127d8381a13ef544d97cb5b6a2268898bf2ed062c3381fb7e15e748",
        "0b6c9124e1e0f40a721572b4f18a4ac3482813d791ec9a1c296e88631ba5c561",
    ),
    "LGPL-3.0": ("9da940a5cdd0ef8c6da67bf24cbe851115f32bfcb87aa56b7dec93a85f943e6d",),
    "MPL-2.0": ("5766bd7420add5715dfdc82f0be976cf7d75a468a2ed566cd62c1dd7c4990200",),
}

# SPDX identifiers mapped to the names used in titles and notices.
LICENSE_NAMES = {
    "0BSD": ("Zero-Clause BSD", "BSD Zero Clause License"),
    "Apache-2.0": (
        "Apache License, Version 2.0",
        "Apache License 2.0",
        "Apache 2.0 License",
    ),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC0-1.0": ("CC0", "CC0 1.0 Universal"),
    "ISC": ("ISC License",),
    "MIT": ("MIT License", "MIT License (MIT)"),
    "MPL-2.0": ("Mozilla Public License, version 2.0", "Mozilla Public License 2.0"),
    "Unlicense": (),
}
GNU_FAMILIES = {
    "AGPL": ("GNU Affero General Public License", ("3.0",)),
    "GPL": ("GNU General Public License", ("2.0", "3.0")),
    "LGPL": ("GNU Lesser General Public License", ("2.1", "3.0")),
}
CREATIVE_COMMONS_TERMS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
CREATIVE_COMMONS_KINDS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")

NOTICE_PREFIXES = (
    "Distributed under",
    "Licensed under",
    "Released under",
    "This project is licensed under",
    "This work is licensed under",
)
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def standard_license_texts() -> Iterator[tuple[str, str]]:
    """Yield ``(license_id, text)`` for full texts, with and without titles, and short notices."""
    for license_id, text in _full_texts():
        yield license_id, text
        for article, title in product(("", "The "), LICENSE_NAMES[license_id]):
            yield license_id, f"{article}{title}\n{text}"
    yield from _gnu_headers()
    for license_id, names in _all_names():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        for prefix, article, name in product(
            NOTICE_PREFIXES, ("", "the "), (license_id, *names)
        ):
            yield license_id, f"{prefix} {article}{name}."
    yield ALL_RIGHTS_RESERVED, "All rights reserved."


def _full_texts() -> Iterator[tuple[str, str]]:
    yield "0BSD", ISC_TEMPLATE.format(condition="")
    yield "Apache-2.0", APACHE_HEADER
    for n_clauses, bullet in product((2, 3), ("{}.", "*")):
        clauses = (f"{bullet.format(i + 1)} {BSD_CLAUSES[i]}" for i in range(n_clauses))
        yield f"BSD-{n_clauses}-Clause", BSD_TEMPLATE.format(
            clauses="\n\n".join(clauses)
        )
    yield "ISC", ISC_TEMPLATE.format(condition=ISC_CONDITION)
    yield "MIT", MIT
    yield "MPL-2.0", MPL_HEADER
    yield "Unlicense", UNLICENSE


def _gnu_headers() -> Iterator[tuple[str, str]]:
    """Yield each GNU header, plus its grant alone, which matches below a line naming the program."""
    for family, (name, versions) in GNU_FAMILIES.items():
        for version, work, terms in product(
            versions, ("program", "library"), GNU_TERMS
        ):
            fields = {
                "work": work,
                "name": name,
                "terms": terms.format(version.removesuffix(".0")),
            }
            yield f"{family}-{version}", GNU_GRANT.format(**fields)
            for source in GNU_SOURCES:
                header = (GNU_GRANT + GNU_DISCLAIMER + GNU_COPY_NOTICE).format(
                    source=source, **fields
                )
                yield f"{family}-{version}", header


def _all_names() -> Iterator[tuple[str, tuple[str, ...]]]:
    yield from LICENSE_NAMES.items()
    for family, (name, versions) in GNU_FAMILIES.items():
        for version in versions:
            short_version = version.removesuffix(".0")
            names = (
                f"{name}, version {short_version}",
                f"{name} v{version}",
                f"{family}v{short_version}",
            )
            yield f"{family}-{version}", names
    for kind, version in product(CREATIVE_COMMONS_KINDS, ("3.0", "4.0")):
        terms = "-".join(CREATIVE_COMMONS_TERMS[term] for term in kind.split("-"))
        jurisdiction = "International" if version == "4.0" else "Unported"
        yield f"CC-{kind}-{version}", (
            f"a Creative Commons {terms} {version} {jurisdiction} License",
        )
