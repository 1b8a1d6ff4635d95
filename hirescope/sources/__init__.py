"""Readers and writers: collected tables, raw JSON envelopes, the paged search API."""
