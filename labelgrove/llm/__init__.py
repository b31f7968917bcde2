"""Preparing text corpora for training language models: filtering, deduplication, decontamination, mixing, formatting.

Unless documented otherwise, operators treat null text as empty, return an empty result for empty input, and pass
through unused columns regardless of their names. An output column overwrites any input column with the same name.
"""
