"""Operators that prepare text corpora for language-model training, on Spark.

Documents are rows with a ``doc_id`` and a ``text``; see each module for what
its operator computes and how it treats NULLs, empty texts, ties and repeats.
"""
