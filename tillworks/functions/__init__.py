"""Column expressions composed from Spark's built-in functions.

Like the built-ins, each takes columns or column names and returns a ``Column``. None of them raises
on malformed data, whether or not ANSI mode is enabled.
"""
