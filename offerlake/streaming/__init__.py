"""Structured Streaming versions of the jobs: running all-time totals over
the fact file streams and the rankings, pair statistics, hourly clicks and
synthetic conversions kept current from them."""
