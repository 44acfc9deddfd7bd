"""Column expressions built entirely from Spark built-in functions.

Arguments are column names or SQL expressions. Each function passes a single SQL string to Spark,
which keeps wide projections fast to build. None depends on the session time zone or ANSI mode.
"""
