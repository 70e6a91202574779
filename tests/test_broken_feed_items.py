"""Fields without a value, against the published documents."""

from __future__ import annotations

import re

import pytest

from feedsmith import jobs


@pytest.mark.parametrize("tables", ["tables_tiny", "tables_odd"])
def test_broken_items_are_those_of_the_documents(spark, tables, request):
    path = request.getfixturevalue(tables)
    expected = set()
    for doc in jobs.export_feeds_all_languages(spark, path).collect():
        for number, item in enumerate(re.findall("  <item>\n(.*?)\n  </item>", doc.document, re.DOTALL), 1):
            fields = dict(re.findall(r"    <(\w+)>(.*?)</\1>", item, re.DOTALL))
            for field, value in fields.items():
                exempt = field == "season_id" or (
                    doc.feed == "watch-related-query" and field == "title" and fields["content_type"] == "ad")
                if not exempt and (value == "None" or not value.strip(" ")):
                    expected.add((doc.language_id, doc.feed, number, field, "missing" if value == "None" else "blank"))
    found = jobs.broken_feed_items(spark, path).collect()
    assert set(map(tuple, found)) == expected and len(found) == len(expected)
    assert {r.problem for r in found} == {"missing", "blank"}
