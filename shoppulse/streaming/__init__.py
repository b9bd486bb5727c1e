"""Structured Streaming jobs; run one with ``python -m shoppulse.streaming <job> ...``."""
