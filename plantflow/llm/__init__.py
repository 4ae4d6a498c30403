"""Preparing text corpora for language-model training, on Spark.

Operators take and return DataFrames; ``queries`` holds the named jobs over a folder of tables
and ``corpus_pipeline.py`` at the top of the repository chains five of them.
"""
