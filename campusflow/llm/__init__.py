"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames and is usable on its own;
`queries` applies each of them to the corpus tables of one folder.
"""
