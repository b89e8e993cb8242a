"""Streaming jobs that incrementally update stored tables as exports, change events and CPU readings arrive.

Data can arrive months late, so no job uses a watermark. Results do not depend on arrival order,
batch sizes or restarts.
"""
