"""Operators that turn crawled text into training data for language models.

The rest of the library does not depend on this package.
"""
