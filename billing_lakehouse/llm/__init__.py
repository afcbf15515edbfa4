"""Prepare text corpora for language-model training, as Spark jobs.

Each module holds one operation on whole tables of documents, pages or
vectors; :mod:`.queries` applies them to a folder of Parquet tables.
"""
