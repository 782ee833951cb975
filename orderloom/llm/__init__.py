"""Training corpus preparation: extraction, filtering, deduplication, mining, sharding, packing.

All operators in this package follow these conventions:

- Every input row gets its own result, even when rows or ids are duplicated.
- Null text is treated as an empty string. Null ids sort last.
- Unrelated columns are never read. A result column overwrites an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""
