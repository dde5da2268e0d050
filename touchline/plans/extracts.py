"""Extracts written for other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.operators.bronze import qualifier_csv_lines


def write_qualifier_csv(csv_results: DataFrame, path: str) -> DataFrame:
    """Write the current qualifying-campaign lines as headed CSV.

    Every column stays text, in input order; each part file carries the
    header line, so the parts are written in parallel and each reads on its
    own.  Empty cells are written quoted so that reading the files back
    tells an empty cell from a missing one.  ``path`` must be new: nothing
    is replaced.  Returns the kept lines.
    """
    lines = qualifier_csv_lines(csv_results)
    (lines.write.option("header", True)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("emptyValue", '""').csv(path))
    return lines
