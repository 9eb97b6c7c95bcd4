"""Test license expressions against hand-computed results, and notice detection against SQL."""

import pytest
from pyspark.sql import functions as F

from duecourse.llm.jobs import license_report
from duecourse.llm.jobs_sql import LICENSE_BASE_NOTICES_SQL
from duecourse.llm.license_expressions import (
    MalformedExpressionError,
    evaluate_postfix,
    to_postfix,
)
from duecourse.llm.licenses import summarize_licenses, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    write_corpus,
    documents,
    make_text,
    run_sql,
)
from tests.support import assert_same_table, sorted_rows


@pytest.mark.parametrize(
    "expression, burden, licenses",
    [
        ("MIT", 0.2, {"mit"}),
        ("GPL-3.0-only OR MIT */ and more", 0.2, {"mit"}),
        ("MIT OR Zlib AND GPL-2.0+", 0.2, {"mit"}),
        ("(MIT OR CC0-1.0) and GPL-2.0+", 0.6, {"cc0-1.0", "gpl-2.0+"}),
        (
            "AGPL-3.0 OR GPL-2.0 WITH Font-exception",
            0.45,
            {"gpl-2.0 with font-exception"},
        ),
        ("CC-BY-NC-SA-4.0.\nOR MIT", 0.9, {"cc-by-nc-sa-4.0"}),
        ("LicenseRef-ours see the file", 0.8, {"licenseref-ours"}),
        pytest.param("(" * 5000 + "ISC" + ")" * 5001, 0.2, {"isc"}, id="deeply nested"),
    ],
)
def test_evaluates_expressions(expression, burden, licenses):
    assert evaluate_postfix(to_postfix(expression.encode())) == (
        pytest.approx(burden),
        licenses,
    )


@pytest.mark.parametrize(
    "expression",
    ["", "OR MIT", "MIT AND", "(MIT", "()", "(A OR B) WITH C", "A WITH B WITH C"],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(MalformedExpressionError):
        evaluate_postfix(to_postfix(expression.encode()))


def test_combines_notices_and_spdx_tags_per_document(spark):
    # Synthetic notices, including a deliberately malformed SPDX tag.
    texts = [
        "é // SPDX-License-Identifier: (GPL-2.0 WITH Some-note) OR MIT",
        "GNU Lesser General\n * Public License, version 3",
        "SPDX-License-Identifier: ISC\nSPDX-License-Identifier:\nAll rights reserved.",
        "do not submit licenses",
        None,
    ]
    docs = documents(spark, [*enumerate(texts), (None, None), (None, None)])
    scanned = scan_licenses(docs.withColumn("labels", F.lit(1)))
    assert sorted_rows(scanned, "doc_id", "labels", "obligations", "burden") == [
        (0, ["gpl-2.0", "mit"], ["mit"], 0.2),
        (1, ["gpl", "gpl-3.0", "lgpl"], ["lgpl"], 0.4),
        (2, *[["isc", "reserved", "unreadable-tag"]] * 2, 1.0),
        *((doc_id, [], [], 0.0) for doc_id in (3, 4, None, None)),
    ]
    assert sorted_rows(summarize_licenses(scanned), "license", "documents")[-1] == (
        None,
        4,
    )


_NOTICES = [
    "CC BY cc-by_CC\nBY",
    "cc cc by by",
    "écc by, cc byé, cc by2, acc by",
    "ALL RIGHTS, RESERVED general public license",
    f"{make_text(300_000, 1)} all rights reserved",
]


@pytest.mark.parametrize("texts", [EDGE_CASE_TEXTS + _NOTICES, []], ids=["odd", "none"])
def test_base_notices_match_sql(spark, tmp_path, texts):
    data_dir = write_corpus(tmp_path, list(enumerate(texts)))
    expected = run_sql(data_dir, LICENSE_BASE_NOTICES_SQL)
    assert_same_table(
        license_report(spark, data_dir).select(expected.column_names), expected
    )
