"""Structured Streaming jobs that process every row exactly once, even across restarts.

The jobs use no watermark, so late rows are never dropped and order state never expires.
"""
