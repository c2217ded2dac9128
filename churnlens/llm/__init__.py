"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames.  Work that SQL functions cannot
express runs on Arrow batches inside Spark tasks; shuffles, joins and counts
are always Spark's own.
"""
