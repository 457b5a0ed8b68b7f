"""Preparation of text corpora for language-model training.

Every operator is a function over DataFrames that runs on Spark's executors;
``jobs`` applies each of them to the tables of a data folder, and
``corpus_pipeline`` beside the package chains them.
"""
