"""Column expressions for parsing dirty export data.

All expressions run in the JVM, return null for unparseable input, and produce the same results regardless of the
session's ANSI mode or time zone.
"""
