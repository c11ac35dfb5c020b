"""End-to-end jobs and reports, one module per feed or subject.

Each query is a function of ``(spark, root)`` that reads the tables under
``root`` and returns a lazy DataFrame. Where a query's result can be stated in
SQL, the module carries that statement as a constant named after what it
computes; the tests run it in DuckDB over the same tables and compare.
"""
