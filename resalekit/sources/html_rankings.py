"""Ranked names from ranking pages: the linked names in a page's numbered table rows."""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, StringType


class TooFewRankedRows(ValueError):
    """Raised when a ranking page has fewer ranked rows than requested."""


class RankingReader(HTMLParser):
    """Collects ``names``: the first link text of each table row whose first cell is a whole number."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.names: list[str] = []
        self._new_row()

    def _new_row(self) -> None:
        self.cells = 0
        self.number = ""
        self.link: str | None = None
        self.in_link = False

    def end_row(self) -> None:
        if self.link and self.link.strip() and self.number.strip().isdecimal():
            self.names.append(self.link.strip())
        self._new_row()

    def handle_starttag(self, tag, attrs):
        if tag == "tr":
            self.end_row()
        elif tag in ("td", "th"):
            self.cells += 1
        elif tag == "a" and self.cells and self.link is None:
            self.link, self.in_link = "", True

    def handle_endtag(self, tag):
        if tag in ("tr", "table"):
            self.end_row()
        elif tag == "a":
            self.in_link = False

    def handle_data(self, data):
        if self.in_link:
            self.link += data
        elif self.cells == 1:
            self.number += data


@pandas_udf(ArrayType(StringType()))
def ranked_names(pages: pd.Series) -> pd.Series:
    """The ranked names of each page, in page order."""

    def read(page: str | None) -> list[str]:
        reader = RankingReader()
        reader.feed(page or "")
        reader.close()
        reader.end_row()
        return reader.names

    return pages.map(read)


def extract_ranked_names(pages: DataFrame, top_n: int = 100, html_col: str = "html") -> DataFrame:
    """``page_id, rank, name`` for the first ``top_n`` ranked rows of every page, in page order.

    Fails when any page has fewer than ``top_n`` rows.
    """
    names = pages.select("page_id", ranked_names(F.col(html_col)).alias("names"))
    short = names.filter(F.size("names") < top_n).select("page_id", F.size("names").alias("n")).first()
    if short:
        raise TooFewRankedRows(f"page {short['page_id']} has {short['n']} ranked rows, expected at least {top_n}")
    ranked = names.select("page_id", F.posexplode(F.slice("names", 1, top_n)).alias("at", "name"))
    return ranked.select("page_id", (F.col("at") + 1).alias("rank"), "name")
