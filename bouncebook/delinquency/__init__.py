"""Delinquency analytics: bounce episodes, time to cure and the collections backlog."""
