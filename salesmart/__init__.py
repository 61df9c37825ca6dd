"""salesmart: a Spark-native sales warehouse and analytics library.

The library conforms the order systems of three companies (AW: normalised
tables, NW: flat tables, AC: file exports with text dates) into one star
schema (product, date_table, order_details), answers product and category
ranking reports over it, and runs the mining jobs a sales team uses:
customer segmentation, monthly demand regression, a season-to-category
classifier and market-basket rules.

Every job is a DataFrame plan: Spark reads, partitions and shuffles the
work; nothing is collected to the driver except model parameters and
per-partition counts.
"""

__version__ = "0.1.0"
