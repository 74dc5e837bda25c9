"""touchline: football event analytics on Spark.

Raw match, event and lineup JSON documents, as a landing job stores them, become six
typed tables (matches, players, events, shots, passes, lineups); key checks guard
their publication, and KPI views, leaderboards, BI measures and season reports are
built on top as plain DataFrame functions.
"""

__version__ = "0.1.0"
