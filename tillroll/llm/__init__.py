"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own interface, and a thin query that applies it to the
``documents`` or ``pages`` table of a folder. Every operator spreads its work over Spark
partitions; Python code only ever sees one batch of rows at a time.
"""
