"""Training-corpus preparation: filters, deduplication, language and quality checks, mixing, packing.

Each module holds one operator with its own general interface; ``jobs`` applies
them to whole tables with the parameters used in production.
"""
