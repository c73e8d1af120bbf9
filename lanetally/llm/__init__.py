"""Text preparation for language model training: extraction, filtering, deduplication, mixing and formatting.

This subpackage uses the library's shared utilities, but the rest of the library does not depend on it.
"""
