"""Jobs that prepare text corpora for training language models.

Every module holds one operation as functions of DataFrames, and a job of ``(spark, base_dir)``
that applies it to the whole table it is meant for.
"""
