"""Structured Streaming refresh of the lake, the mart and live monitors."""
