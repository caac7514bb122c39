"""Operators that turn a crawled corpus into training data.

Encoding, chat formatting, quality scores, duplicate removal, exact vector
search, source mixing, line cleaning, personal data and language labels.
``queries`` applies each of them to a folder of tables.
"""
