"""DataFrame-to-DataFrame building blocks of the jobs.

``cleaning`` types and validates raw rows, ``outcomes`` counts outcomes and
averages readings per period, ``latest`` picks and merges latest versions,
``marks`` keeps how far repeated runs have read, ``regression`` fits many
one-feature models in one grouped aggregate.
"""
