"""Jobs for preparing text corpora for training: language, duplicates, leaks, tokens, archives, shards.

Every operator takes and returns DataFrames; ``queries`` holds the entry points that read the
tables of a folder. Operators pick the columns they need by name and ignore all others, so
extra columns never clash with their own. Nothing outside this package imports it.
"""
