"""Structured Streaming jobs that keep scores, lists and monitoring metrics up to date.

No job sets a watermark, so late records are never dropped and results are independent of arrival
order and micro-batch boundaries. Each job resumes from its checkpoint in the result store.
"""
