"""Corpus preparation for language-model training: filters, deduplication, packing and search.

Each module holds one operator with its own interface and the job that applies
it to the tables of a folder. Jobs take ``(spark, tables_dir)``.
"""
