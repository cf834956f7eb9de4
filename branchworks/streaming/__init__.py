"""Structured Streaming jobs: print attribution and incremental check export."""
