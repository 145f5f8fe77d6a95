"""Tables maintained incrementally from a stream or a daily batch job.

Late data is never dropped, so there are no watermarks. State is kept in queryable stored tables,
and each batch writes only the rows it affects.
"""
