"""Operators that prepare text and vector corpora for language-model training, each a distributed Spark job.

Every operator takes a DataFrame and column names and returns a DataFrame; ``jobs`` applies them to the
``documents``, ``labels`` and ``embeddings`` tables of a folder.
"""
