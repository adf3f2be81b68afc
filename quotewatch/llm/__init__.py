"""Operators that prepare a text corpus for training a language model; see ``README.md`` in this folder.

The rest of the library never imports this package. Unless documented otherwise, an operator returns one output
row per input row, including duplicates, so empty input gives empty output. Result columns overwrite existing
columns of the same name, and all other columns are preserved.
"""
