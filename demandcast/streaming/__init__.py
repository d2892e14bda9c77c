"""Structured Streaming over pickup events: hourly counts under an event-time
watermark, clock-hour history from sliding windows, de-duplication of producer
retries, a quarantine for bad messages, and scoring of each closed hour."""
