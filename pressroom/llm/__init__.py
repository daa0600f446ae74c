"""Preparing text for language-model training: filters, de-duplication, extraction, archives, formatting and packing."""
