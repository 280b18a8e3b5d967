"""Operators that prepare text for training language models.

Each module holds one operator with its general interface and a job that runs
it over a folder of tables.  Nothing else in the library imports this package.
"""
