"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface, and the job that
applies it to a stored table. Nothing else in the library imports this package.
"""
