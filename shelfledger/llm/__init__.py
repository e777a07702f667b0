"""Text preprocessing for language model training: filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this package. Unless documented otherwise, operators take a DataFrame with
`doc_id` and `text`, treat null text as empty, and return an empty result for empty input. Operators that add columns
overwrite existing columns of the same name and preserve all others.
"""
