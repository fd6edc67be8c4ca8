"""Batch loads and reports for trademark-register extracts on Spark.

The package reads register extracts (CSV with a header, or unquoted
delimited lines bound to a declared layout), stages them, writes them into
plain or country-partitioned tables by append or by replacing only the
partitions that receive rows, and runs the checks and reports that go with
such loads.  Everything is lazy DataFrame code on standard Spark; sinks are
the only functions with side effects.
"""

from markreg.layout import COUNTRY_KEY, REGISTER_COLUMNS, TARGET_COLUMNS

__all__ = ["COUNTRY_KEY", "REGISTER_COLUMNS", "TARGET_COLUMNS"]
