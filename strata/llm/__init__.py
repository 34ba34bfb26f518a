"""Operators for preparing language-model training data: scoring, deduplication, search, tokens and privacy.

Nothing outside this package imports it. Each module holds one operator with its
general interface and, where a job runs it over the ``documents`` or
``embeddings`` table, a function of (spark, data_dir) returning that job's report.
"""
