"""Test which text variations license detection tolerates. All copyright holders are fictional."""

import textwrap
from pathlib import Path

import pytest

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_id, make_df
from viewtide.llm import license_texts
from viewtide.llm.license_texts import (
    APACHE_HEADER,
    BSD_CLAUSES,
    BSD_TEMPLATE,
    MIT,
    standard_license_texts,
)
from viewtide.llm.licenses import canonical_lines, read_licenses, scan_licenses
from viewtide.llm.queries import license_scan, read_texts

BSD = BSD_TEMPLATE.format(clauses="\n".join(f"- {clause}" for clause in BSD_CLAUSES))
SYSTEM_LICENSES = Path("/usr/share/common-licenses")
GPL_HEADER = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details.

You should have received a copy of the GNU General Public License
along with this program.  If not, see <https://www.gnu.org/licenses/>.
"""


def canonicalize(text):
    return b"".join(canonical_lines(text))


def test_full_text_match_ignores_formatting_but_not_wording_changes(spark):
    cases = [
        (f"The MIT Licence (MIT)\n\nCopyright (c) 2019-2024 Ada Example\n{MIT}", "MIT"),
        (
            "© Example Ltd\r\n" + MIT.upper().replace('"', "“").replace("\n", "\r\n"),
            "MIT",
        ),
        (MIT.replace("sublicense", "sub-licence").replace(" and ", " & "), "MIT"),
        (MIT.replace("fi", "ﬁ"), "MIT"),
        (
            textwrap.indent(f"Copyright [yyyy] [name]\n{APACHE_HEADER}", " * "),
            "Apache-2.0",
        ),
        (f"Copyright Example Org\nAll rights reserved.\n{BSD}", "BSD-3-Clause"),
        (BSD.replace("COPYRIGHT HOLDER OR", "COPYRIGHT OWNER OR"), "BSD-3-Clause"),
        (MIT.replace("without restriction", "with restriction"), None),
        (MIT + "The Software shall be used for good.", None),
        (MIT[:-40], None),
        ("Copyright 2020 Ada Example", None),
        *((text, None) for text in EDGE_CASE_TEXTS),
    ]
    actual = collect_by_id(
        scan_licenses(make_df(spark, enumerate(text for text, _ in cases)))
    )
    assert [actual[n]["license"] for n in sorted(actual)] == [
        spdx_id for _, spdx_id in cases
    ]
    for n, (_, spdx_id) in enumerate(cases):
        assert actual[n]["licenses"] == ([spdx_id] if spdx_id else [])


@pytest.mark.skipif(not SYSTEM_LICENSES.is_dir(), reason="needs Debian's licence texts")
def test_long_licenses_match_unless_wording_changes(spark):
    spdx_ids = {name: name for name in ("Apache-2.0", "CC0-1.0", "LGPL-2.1", "MPL-2.0")}
    spdx_ids |= {name: f"{name}.0" for name in ("GPL-2", "GPL-3", "LGPL-3")}
    texts = [(SYSTEM_LICENSES / name).read_text() for name in spdx_ids]
    modified_texts = [text.replace(" not ", " ") for text in texts]
    actual = collect_by_id(
        scan_licenses(make_df(spark, enumerate(texts + modified_texts)))
    )
    assert [actual[n]["license"] for n in sorted(actual)] == [
        *spdx_ids.values(),
        *[None] * len(spdx_ids),
    ]


def test_detects_gnu_headers_and_unlicense(spark):
    source_file = (
        f"Demo, a made-up tool.\nCopyright (C) 2020 Ada Example\n\n{GPL_HEADER}\nmain()"
    )
    agpl_header = GPL_HEADER.replace("GNU General", "GNU Affero General")
    texts = [
        GPL_HEADER,
        agpl_header,
        license_texts.UNLICENSE,
        textwrap.indent(source_file, "# "),
    ]
    actual = collect_by_id(scan_licenses(make_df(spark, enumerate(texts))))
    assert [actual[n]["license"] for n in range(4)] == [
        "GPL-3.0",
        "AGPL-3.0",
        "Unlicense",
        None,
    ]
    assert actual[3]["licenses"] == ["GPL-3.0"]


def test_wrapped_license_text_is_not_mistaken_for_copyright_line():
    for text in (MIT, BSD, APACHE_HEADER):
        canonical_forms = {
            canonicalize(textwrap.fill(text, width)) for width in range(50, 130)
        }
        assert canonical_forms == {canonicalize(text)}


def test_standard_licenses_have_distinct_canonical_texts():
    pairs = {(canonicalize(text), name) for name, text in standard_license_texts()}
    assert len(pairs) == len(dict(pairs))


def test_locates_notices_and_ignores_mentions(spark):
    page = (
        f"{APACHE_HEADER}\nIntro.\nReleased under the MIT License.\n"
        "It is not released under the ISC License.\n\n# SPDX-License-Identifier:\n# GPL-3.0"
    )
    row = scan_licenses(make_df(spark, [(1, page)])).first()
    assert (row["license"], row["licenses"]) == (None, ["Apache-2.0", "GPL-3.0", "MIT"])
    assert list(map(tuple, row["license_matches"])) == [
        (1, 10, "header", "Apache-2.0"),
        (13, 1, "line", "MIT"),
        (16, 2, "paragraph", "GPL-3.0"),
    ]


def test_loads_custom_licenses_from_directory(spark, tmp_path):
    for name, text in {
        "Tea": "Brew us tea.",
        "Chai": "BREW US TEA",
        "Blank": "---",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    docs = make_df(spark, [(1, "brew us\ntea"), (2, "..."), (3, MIT)])
    actual = collect_by_id(scan_licenses(docs, read_licenses(spark, str(tmp_path))))
    assert [actual[n]["licenses"] for n in (1, 2, 3)] == [["Chai", "Tea"], [], []]
    assert actual[1]["license"] == "Chai"


def test_detects_every_notice_line_in_sample_data(spark, sample_dir):
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    expected = {
        n: sorted(
            {notices[line] for line in row["text"].split("\n") if line in notices}
        )
        for n, row in collect_by_id(read_texts(spark, sample_dir)).items()
    }
    assert {
        n: r["licenses"]
        for n, r in collect_by_id(license_scan(spark, sample_dir)).items()
    } == expected
    assert sum(map(bool, expected.values())) > 10
