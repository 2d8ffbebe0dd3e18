"""Operators that prepare text documents as language-model training data.

Each module holds one operator on a table of documents; ``queries`` applies
them to the ``documents`` table of a folder. Nothing else in the package
imports this one.
"""
