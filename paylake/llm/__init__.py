"""Corpus operators for language-model training data: clean, deduplicate, mix, shard, pack and format text.

Every operator takes a DataFrame and returns a DataFrame.  The functions that take ``(spark, root)`` apply one
operator to a whole table below ``root`` and return a digest of its result.
"""
