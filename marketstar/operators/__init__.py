"""Reusable DataFrame operators: exact ranking at scale, data checks, upserts."""
