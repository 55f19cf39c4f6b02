"""Text corpus preparation for language-model training: filtering, deduplication, mixing, tokenising and sharding.

See README.md in this directory. The rest of the library does not depend on this package.
"""
