"""Operators that prepare a text corpus for training language models.

This package is separate from the ad analytics code: it reuses a few of its general helpers, and
nothing outside the package depends on it. See ``README.md`` in this folder for a guide.
"""
