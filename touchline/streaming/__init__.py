"""Incremental and streaming jobs over landing documents.

Each micro-batch (or incremental run) parses only the documents that arrived and
appends the parsed narrow rows, with one validity marker per landing, to a landing
log: one folder per batch id. Replaying a batch after a failure overwrites the same
folder, so results are exactly-once across restarts. Stored tables and results are
resolved from the log with the same current-landing rule as the batch jobs, so they
do not depend on arrival order: an older landing never wins over a newer one, and a
re-landed file replaces its match's earlier rows.
"""
