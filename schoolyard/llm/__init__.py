"""Operators that prepare text corpora for language-model training.

Nothing else in the library imports this subpackage. Every operator takes and
returns DataFrames; texts travel to Python in Arrow batches only where an
algorithm has no SQL form.
"""
