"""Licence phrases against a plain search, and licence expressions by hand; all notices are made up."""

import re

import pytest

from stakelens.llm import licenses

NORMAL = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_phrases_and_tags(spark, documents, texts, no_documents):
    notices = {
        100: "Under the MIT License, the mit-LICENSE or the GNU\nGeneral  Public License. MITLicense; submit license",
        101: "// SPDX-License-Identifier: (MPL-2.0 OR Apache-2.0) AND BSD-3-Clause */\nApache\tLicense MIT",
        102: "GNU Lesser General Public License", 103: "é mit license mit license é", 104: "SPDX-License-Identifier:",
        105: "SPDX-License-Identifier: Own-Terms-1.0\n" * 3}
    rows = documents.union(spark.createDataFrame([(i, text, "x", i, None) for i, text in notices.items()], documents.schema))
    found = {row.doc_id: row for row in licenses.find_licenses(rows).collect()}
    everything = texts | notices
    assert found.keys() == everything.keys()
    for i, text in everything.items():
        words = NORMAL.findall(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        want = sorted((at, phrase) for phrase in licenses.NAMES | licenses.NOTICES for at in range(len(words))
                      if words[at:at + phrase.count(" ") + 1] == phrase.split(" "))
        assert (found[i].n_words, sorted(map(tuple, found[i].places))) == (len(words), want)
    labels = {i: (found[i].labels, found[i].duties) for i in (5, *notices)}
    assert labels == {5: ([], 0), 100: (["gpl", "mit"], 0.75), 101: (["apache", "bsd", "mpl"], 0.25), 102: (["gpl", "lgpl"], 0.75),
                      103: (["mit"], 0.25), 104: ([], 0), 105: (["own-terms"], 1)}
    assert licenses.find_licenses(no_documents).collect() == []


@pytest.mark.parametrize("text, labels, duties", [
    ("MIT", ["mit"], 0.25),
    ("GPL-3.0-or-later", ["gpl"], 0.75),
    ("GPL-2.0+ with Classpath-exception-2.0", ["gpl"], 0.5),
    ("MIT or GPL-2.0-only and AGPL-3.0-only", ["mit", "gpl", "agpl"], 0.25),
    ("(MIT OR GPL-2.0-only) AND AGPL-3.0-only", ["mit", "gpl", "agpl"], 1),
    ("((CC0-1.0))", ["cc0"], 0),
    ("MIT OR", ["mit"], 0.25),
    ("(MIT OR MPL-2.0", ["mit", "mpl"], 0.25),
    ("MPL-2.0 AND (", ["mpl"], 0.5),
    ("MIT) and more", ["mit"], 0.25),
    ("MIT as a whole", ["mit"], 0.25),
    ("MIT\nAND GPL-2.0", ["mit"], 0.25),
])
def test_expressions(text, labels, duties):
    assert licenses.evaluate(text.encode()) == (labels, duties)


@pytest.mark.parametrize("text", ["", "(", "or MIT", "()", "*/"])
def test_no_expression(text):
    assert licenses.evaluate(text.encode()) is None
