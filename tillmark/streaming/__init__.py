"""Streaming jobs that incrementally update a stored table as files arrive.

No job uses a watermark, because card transactions arrive weeks late and must still be counted. Results are independent
of arrival order and batch boundaries, and restarting with the same target neither loses nor duplicates rows.
"""
