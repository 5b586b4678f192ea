"""Operators that prepare a text corpus for training language models.

Documents are DataFrames with ``doc_id`` and ``text`` columns. Each operator reads only the columns
listed in its docstring, so extra columns never affect the result, regardless of their names. Texts
are never truncated, and empty input produces empty output. Nothing else in the library imports
this package.
"""
