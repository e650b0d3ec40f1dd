"""Data marts: materialized tables read by dashboards and named metrics.

Facts are pre-aggregated before joining to organizations, so very large merchants do not skew the
joins. No broadcast hints are used: Spark decides which side to broadcast from its size statistics.
"""
