"""Operators that prepare text corpora for language-model training.

Every operator takes and returns DataFrames.  Texts are always read whole and
in the words that ASCII white space separates.
"""
