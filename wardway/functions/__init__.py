"""Column expressions composed from built-in Spark functions.

Arguments typed ``str`` are column names or SQL expressions. The library writes long expressions
as SQL strings because they are parsed in a single JVM call, whereas the ``Column`` API makes
several calls per operator.
"""
