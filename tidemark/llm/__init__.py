"""Preparing text for language-model training: personal data, web archives,
line and document deduplication, packing, vector search, scoring and filters.

Each module holds one operator with a general interface, and the job that runs
it over a folder of tables.  Documents have an id and a text; other columns are
ignored, so their names never clash with the results.
"""
