"""Domain views of the source tables shared by all jobs: appointments, current codes, queue entries and so on.

Business rules for a single record type are defined once here. Rows from both interface families are returned
in a common schema with a ``family`` column.
"""
