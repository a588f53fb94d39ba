"""Jobs that keep results current as files land.

``cases`` and ``weather`` hold the Structured Streaming jobs, ``incremental``
the repeated batch refresh of the annual table, ``common`` the shared
reading and running of streams.
"""
