"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation over a table of documents or vectors;
``queries`` applies them to the tables of a folder.
"""
