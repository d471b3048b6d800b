"""Names that differ only in case, white space or Unicode form."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import ship_package

#: Characters with the Unicode property White_Space.
_SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def folded(name: str) -> str:
    """The form that spellings of one name share: decomposed, case folded, with single spaces inside."""
    text = unicodedata.normalize("NFD", unicodedata.normalize("NFD", name).casefold())
    return _SPACES.sub(" ", text).strip(" ")


def name_variants(names: DataFrame) -> DataFrame:
    """Names with at least one other spelling: ``name, main_name, row_count``.

    ``names`` has ``name`` and the number of rows ``n``, repeated names adding up.
    The main name has the most rows; of equal ones it is the first by code points.
    """

    @F.pandas_udf("string")
    def key(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield part.map(folded)

    ship_package(names.sparkSession)
    counted = names.where("name is not null").groupBy("name").agg(F.sum("n").cast("long").alias("row_count"))
    keyed = counted.withColumn("key", key("name"))
    mains = keyed.groupBy("key").agg(F.count("*").alias("spellings"), F.min(F.struct(-F.col("row_count"), "name")).alias("main"))
    return keyed.join(mains.where("spellings > 1"), "key").select("name", F.col("main.name").alias("main_name"), "row_count")
