"""Structured Streaming jobs.

None of these jobs uses a watermark, so late data is never dropped. Their results therefore
do not depend on micro-batch boundaries or restarts.
"""
