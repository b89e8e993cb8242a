"""Text corpus preparation for language-model training: filtering, deduplication, mixing, packing and storage.

The rest of the library does not depend on this package.
"""
