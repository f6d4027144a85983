"""Jobs that turn crawled text, pages and vectors into training data.

Every operator takes and returns DataFrames. ``jobs`` holds one
``(spark, root)`` function per question asked of the shared tables.
"""
