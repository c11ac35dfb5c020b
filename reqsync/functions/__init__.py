"""Column expressions: keys, names, titles, salaries and dates.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""
