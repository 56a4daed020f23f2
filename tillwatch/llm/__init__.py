"""Text preprocessing for language model training: scanning, filtering, deduplication and packing.

Every operator takes a DataFrame with `doc_id` and `text`, and handles edge cases the same way:

- Documents are keyed by `doc_id`. Rows with a null key are dropped, and duplicate keys are
  deduplicated by keeping the lexicographically greatest text.
- Null text is treated as an empty string. Text is never truncated.
- Other columns are ignored, regardless of their names.
- Empty input produces an empty result with the usual schema.
- Ties are broken by the smallest `doc_id`.

Words and shingles are compared by 64-bit hashes, so "exact" means exact up to hash collisions.
"""
