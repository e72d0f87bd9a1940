"""Operators that prepare training text: filtering, de-duplication, scoring, counting and mixing."""
