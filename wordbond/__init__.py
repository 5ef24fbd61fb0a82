"""wordbond: collocation extraction over dated n-gram corpora, built on Spark DataFrames.

The library takes yearly one-word and two-word n-gram counts, removes stop words, totals the
counts per decade, scores every word pair with Dunning's log-likelihood ratio and reports the
strongest pairs of every decade.  Every step is a DataFrame-in, DataFrame-out function so that
Catalyst plans the whole chain; the jobs in :mod:`wordbond.plans` and :mod:`wordbond.streaming`
wire the steps to tables, saved stages and reports.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
