"""Operators that turn raw text and web pages into training data for language models.

They work on DataFrames with `doc_id` and `text` columns and share these conventions:

- Null text is treated as an empty string, and input text is never truncated.
- Each row gets its own result, so duplicate rows get identical results. Empty input returns an
  empty DataFrame with the normal output schema.
- Operators that add columns overwrite existing columns of the same name and pass all others through.
"""
