"""Jobs: whole-table queries and maintenance runs built from the operators.

Every job takes ``(spark, data_dir)``, reads its input tables from
``data_dir`` and returns a DataFrame. Jobs that maintain a table write it as
a new version below the session's shared folder before returning it.
"""
