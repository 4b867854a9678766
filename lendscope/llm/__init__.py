"""Preparation of text and vector corpora for training language models.

Every operator takes and returns DataFrames, reads whole texts, and treats
each input row as one document or vector.  ``run_<name>(spark, sf_dir)`` applies an
operator to the corpus tables of a folder and returns one row per document
(or vector, pair, piece) with digests that make results easy to compare.
"""
