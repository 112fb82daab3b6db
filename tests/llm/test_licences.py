import textwrap

from riskmart.llm import queries
from riskmart.llm.licence_catalogue import (
    MIT,
    LICENCE_TEXTS,
    built_in_catalogue,
    read_catalogue,
)
from riskmart.llm.licences import licence_digests, scan_licences
from tests.llm.corpus import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def test_matching_ignores_only_cosmetic_differences(spark):
    # The copyright holders are fictitious.
    bsd = (
        LICENCE_TEXTS["BSD-3-Clause"]
        .replace("1.", "*")
        .replace("2.", "(b)")
        .replace("COPYRIGHT HOLDER", "COPYRIGHT\nOWNER")
    )
    header = textwrap.indent(
        LICENCE_TEXTS["Apache-2.0"]
        .replace("License", "Licence")
        .replace("http", "https"),
        "// ",
    )
    cases = [
        (
            f"MIT License\r\n\r\nCopyright (c) 2020 A. Person\r\n\r\n{MIT}",
            ["MIT"],
            True,
        ),
        *(
            (textwrap.fill(MIT.upper().replace('"', "“"), width), ["MIT"], True)
            for width in range(20, 50)
        ),
        (f"© 1999 Some Company\nAll rights reserved.\n\n{bsd}", ["BSD-3-Clause"], True),
        (f"// Copyright 2021 Some Company\n{header}", ["Apache-2.0"], True),
        (
            f"{generate_text(1, 30)}\n\n{LICENCE_TEXTS['MPL-2.0']}\n\nx\n# SPDX-License-Identifier: ISC",
            ["ISC", "MPL-2.0"],
            False,
        ),
        (MIT.replace("free of charge", "for a fee"), [], False),
        (f"{MIT} Not for commercial use.", [], False),
        ("This is not released under the MIT License.", [], False),
    ]
    docs = documents(spark, [(doc_id, case[0]) for doc_id, case in enumerate(cases)])
    actual = scan_licences(docs, built_in_catalogue(spark)).orderBy("doc_id").collect()
    assert [(row.licences, row.is_licence_text) for row in actual] == [
        case[1:] for case in cases
    ]
    assert [row.licence for row in actual[-4:-2]] == ["ISC AND MPL-2.0", None]


def test_licence_digests_are_unique(spark):
    assert (
        licence_digests(built_in_catalogue(spark))
        .groupBy("digest")
        .count()
        .filter("count > 1")
        .isEmpty()
    )


def test_catalogue_loads_from_files_and_edge_case_rows_do_not_match(spark, tmp_path):
    # A fictitious licence.
    (tmp_path / "House-1.0.txt").write_text(
        "Copyright <year> <owner>\n\nUse it whilst you can.\n"
    )
    (tmp_path / "Blank.txt").write_text("...\n")
    catalogue = read_catalogue(spark, str(tmp_path))
    rows = [*make_edge_case_rows(), *[(1, "USE IT, WHILE YOU CAN")] * 2]
    result = scan_licences(with_conflicting_columns(documents(spark, rows)), catalogue)
    assert to_multiset(result.select("doc_id", "licence")) == to_multiset(
        (row[0], "House-1.0" if row[0] == 1 else None) for row in rows
    )
    assert scan_licences(documents(spark, []), catalogue).collect() == []


def test_detects_corpus_notices_without_python_udfs(spark, corpus_dir, corpus_rows):
    result = queries.licence_scan(spark, corpus_dir)
    lines_by_doc = {
        row[0]: set(map(str.strip, row[1].split("\n"))) for row in corpus_rows
    }
    expected = {
        doc_id: sorted(map(NOTICES.get, lines & NOTICES.keys()))
        for doc_id, lines in lines_by_doc.items()
    }
    assert {row.doc_id: row.licences for row in result.collect()} == expected
    assert {licence for licences in expected.values() for licence in licences} == set(
        NOTICES.values()
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()
