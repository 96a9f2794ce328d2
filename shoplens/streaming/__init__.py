"""The real-time ad-click job on Structured Streaming."""
