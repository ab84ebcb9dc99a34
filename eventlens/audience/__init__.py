"""Audience analytics: new vs. returning users, retention, RFM, store overlap and device linking.

Every job first aggregates a user's rows by day or week. This bounds downstream per-user work by
the number of periods, regardless of how many events a single user ID has.
"""
