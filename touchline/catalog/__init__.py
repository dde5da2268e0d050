"""Named queries over a raw data set: each takes (spark, root) and returns a DataFrame.

``root`` is the folder holding the raw Parquet tables.  Jobs that write
tables or models put them in the session's workspace (see
``touchline.session.workspace``), in a folder private to that data set.
"""
