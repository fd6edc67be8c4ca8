"""Whole jobs built from the readers, operators and sinks."""
