"""Prepare text corpora for language-model training: cleaning, deduplication, tokenization and sharding.

Operators take a DataFrame of documents with an integer `doc_id` and a string `text`, where null is treated as empty.
Other columns may have any name: filters pass them through unchanged, and other operators ignore them unless documented
otherwise. Empty input produces empty output. Nothing else in the library depends on this package.
"""
