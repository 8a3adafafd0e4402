"""dugout: Spark jobs for a baseball tracking-data platform.

The package loads vendor tracking files (pitch and fielder-positioning CSV
lines) into team, ballpark, player, game and pitch tables, reconciling
provisional ("unverified") and final ("verified") deliveries of a game. It
also answers the platform's filtered, paged lookups, merges scoreboard feeds,
publishes season documents, rolls up widget launch metrics and audits widget
access tokens in bulk.

Every operator is a plain function from DataFrames to DataFrames; only the
modules under ``dugout.plans`` and ``dugout.streaming`` read or write storage.
"""

__version__ = "0.1.0"
