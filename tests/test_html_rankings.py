"""Ranked names are read from table rows however the page is laid out."""

import pytest

from resalekit.sources.html_rankings import TooFewRankedRows, extract_ranked_names

# A page made up for the test: a heading row, spaced and nested markup, a row without a number, an unclosed row.
PAGE = """<table><tr><th>Rank</th><th><a href="/sort">School</a></th></tr>
<tr class="x"><td> 1 </td><td><a href="/a"> St <b>Anne&#39;s</b>  Primary
</a> <a href="/map">map</a></td></tr>
<tr><td>advert</td><td><a href="/ad">Tuition</a></td></tr>
<TR><TD>2</TD><TD>note</TD><TD><A HREF="/b">A &amp; B</A></TD></TR>
<tr><td>3<td><a href="/c">Last</a></table>"""


def test_ranked_names(spark):
    pages = spark.createDataFrame([(1, PAGE)], "page_id int, html string")
    got = [tuple(r) for r in extract_ranked_names(pages, top_n=3).orderBy("rank").collect()]
    assert got == [(1, 1, "St Anne's  Primary"), (1, 2, "A & B"), (1, 3, "Last")]
    assert extract_ranked_names(pages, top_n=2).count() == 2


def test_too_few_rows_fail(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None)], "page_id int, html string")
    with pytest.raises(TooFewRankedRows, match="page 2 has 0"):
        extract_ranked_names(pages, top_n=1)
