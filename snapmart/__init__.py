"""A Spark warehouse for workforce snapshots: ingestion, cleaning, star schema and reports."""

import logging

logging.getLogger(__name__).addHandler(logging.NullHandler())
