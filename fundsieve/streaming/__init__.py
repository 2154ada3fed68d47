"""Structured Streaming jobs that update results incrementally.

The jobs reuse the batch operators' expressions. None uses a watermark: duplicate or late rows may
arrive at any time, and the results do not depend on arrival order, batching or restarts.
"""
