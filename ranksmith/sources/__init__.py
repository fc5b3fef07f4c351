"""Readers and writers: raw text lines, delimited files, JSON Lines, JDBC,
and the parsers that turn raw lines into typed tables with a quarantine of
lines that do not parse."""

from ranksmith.sources.parsed import Parsed

__all__ = ["Parsed"]
