"""Operators that prepare text corpora for training language models.

Each module holds one operator: balanced sharding, chat formatting, quality
scoring, subword encoding, secret scanning, main-text extraction, embedding
near-duplicates, repeated-passage removal, benchmark decontamination,
SimHash near-duplicates, a filter audit, inner-product search and fill-in-middle. ``jobs`` applies them to the tables of a folder.
"""
