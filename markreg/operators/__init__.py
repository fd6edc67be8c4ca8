"""Transformations and reports over register rows; all lazy, none collects rows."""
