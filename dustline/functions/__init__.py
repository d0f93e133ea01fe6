"""Column expressions.

Each function takes column names or SQL expression strings and returns a native Spark
``Column``. Results are independent of the session time zone, ANSI mode and system locale.
"""
