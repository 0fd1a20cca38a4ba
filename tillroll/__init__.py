"""tillroll: PySpark jobs for an online shop's sales reporting, catalog reads, table maintenance and cart streams."""
