"""Operators that turn raw pages and documents into a training corpus for language models.

Every operator takes a DataFrame with `doc_id` and `text` (`page_id`, `url` and `html` for pages).
Unless documented otherwise, edge cases are handled as follows:

- Null text is treated as empty. Text of any length is processed without truncation.
- Rows with a null ID are dropped, since results cannot reference them.
- Each duplicate input row produces its own output row.
- Other columns are never read, so their names cannot collide with output columns.
- Empty input produces empty output.

Intermediate tables are written to `spark.checkpoint.dir`, and all randomness is derived by hashing
IDs and seeds, so task retries produce the same rows.
"""
