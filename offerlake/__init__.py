"""Spark jobs for an affiliate tracker's smart offers.

A smart offer is an umbrella over the ordinary offers that share its geo and
app package. The jobs in :mod:`offerlake.plans` assign offers to smart offers,
price each smart offer from its active members, rank members by earnings per
click, and emit marked synthetic conversions for under-converting traffic.
Every job is a DataFrame transformation; readers and writers live in
:mod:`offerlake.sources`, column rules in :mod:`offerlake.functions`, reusable
table operators in :mod:`offerlake.operators` and incremental versions in
:mod:`offerlake.streaming`.
"""

__version__ = "0.1.0"
