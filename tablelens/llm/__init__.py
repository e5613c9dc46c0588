"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator (DataFrame in, DataFrame out); ``jobs``
applies them to the tables of a corpus folder.
"""
