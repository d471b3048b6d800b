"""tidemark: keyed tables and their type 2 history, maintained with Spark.

The package turns change logs into slowly changing dimensions (type 2),
applies new batches of changes, answers current, full-history and
point-in-time questions, maintains keyed tables with bulk insert, delete,
update and get-or-create requests, and moves tables between Parquet, CSV,
``.xlsx`` workbooks and JDBC databases.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, joins, aggregates and windows; only the workbook and CSV codecs
run Python inside tasks.
"""

from tidemark.functions.timestamps import OPEN_TEXT, open_ts

__all__ = ["OPEN_TEXT", "open_ts"]
