import textwrap

from thermalert.llm import licences
from thermalert.llm.licences import KNOWN, NOTICES, document_licences, find_notices, with_licences


def test_wording_decides():
    for name, notice in NOTICES.items():
        assert [(f[1], f[3]) for f in find_notices(f"Some words first.\n{notice.upper()}\nMore.")] == [(name, True)]
        assert [f[1] for f in find_notices(f"As told before, {notice} And so on.")] == [name]
    assert find_notices("Licensed under the Apache License, Version 1.1.")[0][1:2] + find_notices(
        "Licensed under the Apache License, Version 1.1."
    )[0][3:] == ("Apache-2.0", False, "-2.0 +1.1")
    assert find_notices("A driving licence is needed to rent a car in most places.") == []


def test_texts_headers_and_tags():
    for name, text in KNOWN:
        wrapped = "\n".join(f" * {line}" for line in textwrap.wrap(text, 60, break_on_hyphens=False))
        assert [(f[0], f[1], f[3]) for f in find_notices(f"/* Words.\n{wrapped}\n */ code")] == [(1, name, True)]
    assert [f[:2] for f in find_notices("# SPDX-License-Identifier: MIT\n\n// SPDX-License-Identifier: (MIT OR Apache-2.0)")] == [
        (0, "MIT"), (2, "(MIT OR Apache-2.0)"),
    ]
    notices = "Released under the MIT License.\nAll rights reserved.\nAll rights reserved."
    assert [f[:2] for f in find_notices(notices)] == [(0, "MIT"), *((i, "LicenseRef-All-Rights-Reserved") for i in (1, 2))]


def test_every_notice_of_the_table(spark, sf01):
    found = document_licences(spark, sf01)
    lines = spark.read.parquet(f"{sf01}/documents.parquet").selectExpr("explode(split(text, '\\n')) as line")
    assert found.count() == lines.where("line rlike '(?i)licensed? ' or line rlike 'License' or line rlike 'All rights reserved'").count() > 0
    assert found.where("not exact").count() == 0


def test_short_forms_and_addresses():
    forms = {
        "This page is licensed under a Creative Commons Attribution 4.0 International License": "CC-BY-4.0",
        "You may use it under the Apache License 2.0 or later": "Apache-2.0",
        "Licensed under GPLv3": "GPL-3.0",
        "Licensed under the BSD 3-Clause License": "BSD-3-Clause",
        "See https://creativecommons.org/licenses/by-sa/4.0/ for details": "CC-BY-SA-4.0",
    }
    for text, name in forms.items():
        assert [f[1] for f in find_notices(f"Some words before.\n{text}. And more words after it.")] == [name]


def test_compression_leaves_out_no_notice(spark, sf01, monkeypatch):
    texts = [r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").where("text rlike '(?i)licen|rights'").collect()]
    texts += [f"Some words. {' '.join(text.split()[:-1])} changed. " * 2 for _, text in KNOWN]
    found = [find_notices(text) for text in texts]
    monkeypatch.setattr(licences, "LEAST_SAVED", -1e9)
    assert found == [find_notices(text) for text in texts] and sum(map(len, found)) > 100


def test_odd_rows(spark):
    df = spark.createDataFrame([(None, "x"), ("", "x"), ("licence " * 50_000, None), ("Released under the MIT License.", "x")], "text string, line string")
    assert sorted(len(r.licences) for r in with_licences(df).collect()) == [0, 0, 0, 1]
    assert with_licences(df.limit(0)).count() == 0
