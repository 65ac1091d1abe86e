"""Runnable jobs: each takes a session and the folder holding the exports.

A job reads the tables it needs, composes operators into one plan, writes
what it is meant to store, and returns its result as a DataFrame.
"""
