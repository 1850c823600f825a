"""Prepare a text corpus for LLM training: filter, deduplicate, redact and mix.

Operators read `doc_id` and `text` from the input table and ignore all other columns, regardless of
name. Null text is treated as an empty string, and empty input produces empty output.
Nothing else in the library depends on this package.
"""
