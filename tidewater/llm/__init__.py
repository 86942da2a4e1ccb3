"""Operators that prepare text for training language models.

Each module holds one operator as a function over DataFrames; ``queries``
applies them to whole tables.  Nothing else in the package imports this one.
"""
