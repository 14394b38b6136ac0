"""Operators that prepare text for training language models.

Packing, chat formatting, token files, toxicity and language models, repeated
passages, web archives, benchmark overlap and near-duplicate detection. Each
module holds one operator; ``jobs`` applies them to a folder of tables.
"""
