"""Structured Streaming forms of the scoring, history and alerting loops."""
