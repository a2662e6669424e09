"""Incremental and streaming maintenance of the cleaned postings table."""
