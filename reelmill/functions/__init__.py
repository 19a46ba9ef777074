"""Column expressions for parsing dirty text.

All expressions run in the JVM, return null instead of raising on unparseable input, and behave
the same with ANSI mode on or off.
"""
