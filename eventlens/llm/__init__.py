"""Text corpus preprocessing for language model training.

Unless documented otherwise, operators take a DataFrame with `doc_id` and `text` columns. The
following rules apply to all of them; each docstring covers the operator-specific behaviour:

- Null text is treated as an empty string, and text is never truncated.
- Operators select only their documented input columns, so extra columns cannot cause name clashes.
- Empty input produces an empty result with the usual schema.
- Lineage is truncated by writing tables under `spark.checkpoint.dir`, so jobs tolerate executor loss.

Nothing else in the library depends on this package.
"""
