"""Queries over a folder of tables, one function per query, and the writing jobs.

``analytics``, ``search`` and ``deliveries`` hold functions of
``(spark, tables_dir)`` returning DataFrames, with equivalent SQL beside the
ones that have a set-based statement; ``jobs`` holds the import, quarantine,
append, merge, report and search jobs, which take their paths as arguments.
"""
