"""Streaming and batch hashtag analytics for a feed of short messages."""
