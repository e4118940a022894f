"""Operators that prepare a text corpus for training: filtering, deduplication, scoring, mixing, packing and sharding.

A documents DataFrame has an integer ``doc_id`` column and a ``text`` column. Throughout the package, null text is
treated as an empty string, documents are always processed in full, and empty input produces empty output. Extra columns
may have any name: operators either ignore them or pass them through unchanged, except that an added column overwrites
an existing one of the same name. No code outside this package imports it.
"""
