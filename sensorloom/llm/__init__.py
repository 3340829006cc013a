"""Text preprocessing for language model training: filtering, deduplication, search, sharding and tokenisation.

Nothing else in the library depends on this package. Its README lists the operators and their shared conventions.
"""
