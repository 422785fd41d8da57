"""Operators that prepare text corpora for language-model training.

Every operator takes DataFrames and returns DataFrames; the modules are named
for what they do.  Nothing else in the library imports this package.
"""
