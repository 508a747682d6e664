"""Text corpus preprocessing for language model training.

Each operator has its own module, which ends with a report that runs it on a data directory.

* ``language``: language identification from text, markup and URL.
* ``line_rules``: line-level cleaning using only SQL functions.
* ``quality``: model-based, calibrated quality scoring.
* ``cross_entropy``: cross-entropy difference between a target and a background corpus.
* ``jaccard``: near-duplicate detection using word shingles.
* ``repeats``: removal of repeated passages, built on ``suffix_array``.
* ``contamination``: benchmark contamination detection.
* ``personal_data``: PII detection and masking.
* ``packing``: cost-balanced packing of training sequences.
* ``token_store``: token ID storage in Parquet list columns.
"""
