"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. For an overview, see ``queries``, which applies
each operator to the input tables with typical settings.
"""
