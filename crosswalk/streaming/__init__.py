"""Streaming versions of the jobs, which process new files as they arrive in the source tables.

None of them uses a watermark. Rows arrive in booking order or days late, and late data must not be dropped.
"""
