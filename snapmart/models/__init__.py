"""Spark MLlib models trained on the mart and evaluated on held-out employees."""
