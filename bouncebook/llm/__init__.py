"""Prepare text corpora for language model training: filtering, deduplication and packing.

The operators take *documents*: any DataFrame with an integer ``doc_id`` and a string ``text``.
Unless documented otherwise, each operator:

- returns every input row once, including duplicates, with its result columns added;
- passes other columns through, except that a result column replaces one of the same name;
- treats null text as empty, and processes each text in full regardless of length;
- returns an empty result with the same columns for empty input.
"""
