"""Operators for preparing text corpora: counting, de-duplicating, scanning, scoring and mixing."""
