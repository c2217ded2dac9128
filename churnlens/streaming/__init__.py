"""Structured Streaming versions of the roll-ups: files arrive, stored tables stay current."""
