"""Text-corpus operators for building training data: quality, duplicates, leaks, personal data, tokens.

Each module holds one operator with its own interface.  ``queries`` applies each
one to a whole table with the parameters used in production.
"""
