"""A PySpark medallion warehouse (bronze, silver, gold) for an online shop's order and customer feeds."""

__version__ = "0.1.0"
