"""Structured Streaming jobs.

Pages and records can arrive arbitrarily late, so no job uses a watermark. Each job's state
accepts late and out-of-order rows, and its result does not depend on input order or micro-batch
boundaries.
"""
