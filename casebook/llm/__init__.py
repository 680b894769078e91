"""Prepare a text corpus for training language models: score, filter, deduplicate, encode, shard.

Operators take a DataFrame with an integer `doc_id` and a string `text`. Unless documented
otherwise, they all handle edge cases the same way:

- Null text is treated as an empty string, and text is never truncated.
- Every input row is a separate document with its own result, even if its ID is null or duplicated.
- Other columns are ignored regardless of name; filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""
