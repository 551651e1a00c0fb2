"""Operators that prepare text corpora for language-model training.

Each module holds one operator with a general interface (a DataFrame in, a
DataFrame out, parameters as keyword arguments) and, at its end, the query
that applies it to the tables of one dataset folder. Nothing outside this
subpackage imports it.
"""
