"""Operators that prepare text for training language models: deduplication,
language and toxicity scores, license scans, chat formatting, tokenising and
packing. Each module holds one operator; ``queries`` applies them to the tables
of a data folder."""
