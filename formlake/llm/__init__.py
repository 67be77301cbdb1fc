"""Operators for preparing text corpora: quality rules, deduplication,
decontamination, secret and license scans, page extraction, chat formatting and
packing.  Each module holds one operator; ``jobs`` applies them to whole tables.
"""
