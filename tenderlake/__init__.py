"""PySpark analytics for public-procurement records: contracts, cleaning, profiling, a star
schema with repeatable keys, data-quality checks, reconciliation and report measures."""
