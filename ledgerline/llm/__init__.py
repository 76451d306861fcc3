"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames. Those that need intermediate
tables write them to the shared folder named by `spark.checkpoint.dir`.
"""
