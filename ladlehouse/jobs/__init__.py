"""Warehouse loads packaged as standalone jobs.

Each job takes a session and a folder of input tables, runs the production loads into a new warehouse in the cluster's
shared folder, and returns the stored results. Inputs are never modified, so jobs serve as dry runs of a refresh.
"""
