"""Text preprocessing for language model training: filtering, deduplication, redaction, tokenization and packing.

Nothing else in reeltone imports this package. `jobs` applies each operator to a directory of tables.
"""
