"""Corpus preprocessing for language model training: extraction, filtering, deduplication and encoding.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Operators that add columns preserve all input rows and columns, except that an output column overwrites any
  input column with the same name.
- IDs may be null or duplicated. Each row is treated as a separate document.
- Texts are never truncated. Null text is treated as an empty string.
- Operators that need corpus statistics scan their input more than once, so it must not change between scans.
  Their intermediate tables are stored under ``spark.checkpoint.dir`` and survive executor loss.
"""
