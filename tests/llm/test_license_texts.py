"""Whole license texts are found by their heads, each as its own version."""

from agroweather.llm.licenses import TEMPLATES, find_notices

REST = (" Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not "
        "allowed. This program comes with terms and conditions for copying, distribution and modification. ") * 3


def test_each_version_is_told_apart(spark):
    names = [n for n in TEMPLATES if n.startswith(("GPL", "LGPL", "AGPL", "GFDL", "Artistic"))]
    rows = [(n, TEMPLATES[n][0].replace(" Version", "\n\n   Version").upper() + REST) for n in names]
    # The notice that the text of the first version proposes for programs.
    rows.append(("GPL-1.0", "You can redistribute it and/or modify it under the terms of the GNU General Public License as "
                 "published by the Free Software Foundation; either version 1, or (at your option) any later version."))
    texts = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    found = sorted((r.doc_id, r.license) for r in find_notices(texts).collect())
    assert found[:len(names)] == [(i, n) for i, (n, _) in enumerate(rows[:-1])]
    assert not {name for i, name in found if i == len(names)} - {"GPL-1.0"}
