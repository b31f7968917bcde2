"""Structured Streaming jobs for ingestion, scoring, monitoring and training.

No stream sets a watermark: late rows are still processed and duplicates are detected however late they arrive.
Restarting a stream with the same output directory resumes it without losing or duplicating rows.
"""
