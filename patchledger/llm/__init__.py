"""Preparing text corpora for training language models: filtering, deduplication, mixing,
packing, formatting and scoring, each as a Spark operator over a table of documents."""
