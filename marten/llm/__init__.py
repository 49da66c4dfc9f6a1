"""Operators that prepare text corpora for language-model training.

One module per operator. Each has general functions over any DataFrame, and one
that applies them to the tables of a corpus folder.
"""
