"""Streaming jobs that update tables incrementally as data lands.

No watermarks are used because data can arrive months late and must still be processed. Results are
independent of batch boundaries, input order, duplicate delivery and restarts.
"""
