"""Operators that turn crawled text into training data for language models.

Each module holds one operator and, below it, the job that applies it to a
folder of landed tables.  Nothing else in the library imports this package.
"""
